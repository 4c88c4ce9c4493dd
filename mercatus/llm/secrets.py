"""Credentials in texts, with false positives removed by a random forest.

A pattern finds candidates: long tokens, and values given to a name. The forest
judges each by its length, its changes between kinds of character, how much of
it is dictionary words, the path it was found under and the words beside it.
It learns from labelled findings. Where nobody has labelled any, findings that
speak for themselves serve: formats that issuers document, values given to a
credential's name, and plain words. What has an issuer's format is a secret
whatever the forest says.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm.storage import document_key, read_table
from mercatus.session import stored

# after = or :, a value of 8 or more characters, in quotes all up to the closing one; or any token of 16 or more
CANDIDATE = (r"""(?<![A-Za-z0-9+/_-])(?:(?<=[=:] ?")[^"\s]{8,}(?=")|(?<=[=:] ?')[^'\s]{8,}(?=')"""
             r"""|(?:(?<=[=:]["' ]{0,2})[A-Za-z0-9+/_.-]{8,}|[A-Za-z0-9+/_-]{16,})={0,2})""")
# documented formats: cloud access keys, source hosts' tokens, chat tokens, payment keys; a full stop may follow
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})\.*$"
# the part of an issuer's format that all its keys begin with
PREFIX = r"^(AKIA|[a-z]+(_live)?[_-])"
NAMED = r"(?i)(password|passwd|secret|token|api_?key|access_?key|private_?key)[\"']?\s*[=:]\s*[\"']?$"
PLAIN = r"^([A-Za-z]?[a-z]+|[A-Z]+)([-_/][A-Za-z]?[a-z]+)*$"
NAME = r"([\pL_]+)[^\pL_]*$"
AROUND = 40
LIKELY = 0.5
# findings of each label that the forest is fitted on, shared out among formats and chosen by a hash
SAMPLE = 10_000
SEED = 42
# shorter runs of letters don't count as dictionary words
WORD_LENGTH = 4
HASHED = 32
TREES = 20
DEPTH = 6
REPLACEMENT = "[secret]"


def findings(docs: DataFrame) -> DataFrame:
    """Candidates of every text: key, doc_id, path, nth, start, candidate, before and after.

    ``nth`` counts a text's candidates from 0, ``start`` its characters.
    """
    path = F.coalesce(F.col("source").cast("string"), F.lit(""))
    cut = (docs.where(F.col("text").rlike(CANDIDATE))
           .select("doc_id", document_key(docs).alias("key"), path.alias("path"),
                   F.split("text", CANDIDATE, -1).alias("parts"),
                   F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found")))
    # the end of each candidate, summed up from the parts before it
    ends = F.aggregate(F.arrays_zip("parts", "found"), F.array().cast("array<int>"), lambda done, x: F.concat(
        done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
                      + F.length(x["parts"]) + F.coalesce(F.length(x["found"]), F.lit(0)))))
    around = F.transform("found", lambda candidate, i: F.struct(
        i.alias("nth"), candidate.alias("candidate"), F.right(F.get("parts", i), F.lit(AROUND)).alias("before"),
        F.left(F.get("parts", i + 1), F.lit(AROUND)).alias("after"),
        (F.get("ends", i) - F.length(candidate)).alias("start")))
    return cut.withColumn("ends", ends).select("doc_id", "key", "path", F.inline(around))


def dictionary(spark: SparkSession, tokenizers: str | None = None) -> DataFrame:
    """Words of a public vocabulary as (word): its pieces of four or more letters, in lower case."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in lines}
    words = sorted(p.decode() for p in pieces if len(p) >= WORD_LENGTH and p.isalpha())
    return spark.createDataFrame(pa.table({"word": words}))


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add what the forest looks at to findings, which need a unique ``finding`` number."""
    candidate = F.col("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(candidate, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    changes = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    runs = F.regexp_extract_all(candidate, F.lit(f"[A-Za-z][a-z]{{{WORD_LENGTH - 1},}}"), F.lit(0))
    known = (found.select("finding", F.explode(runs).alias("run")).join(words, F.lower("run") == F.col("word"))
             .groupBy("finding").agg(F.sum(F.length("run")).alias("covered")))
    name = lambda text: F.lower(F.regexp_extract(text, NAME, 1))
    return (found.join(known, "finding", "left")
            .withColumn("length", F.length(candidate).cast("double"))
            .withColumn("changes", (changes / F.length(candidate)).cast("double"))
            .withColumn("digits", F.length(F.regexp_replace(candidate, "[^0-9]", "")) / F.length(candidate))
            .withColumn("coverage", F.coalesce(F.col("covered") / F.length(candidate), F.lit(0.0)))
            .withColumn("word_before", name(F.col("before")))
            .withColumn("word_after", F.lower(F.regexp_extract("after", r"^[^\pL_]*([\pL_]+)", 1)))
            .drop("covered"))


def self_evident(found: DataFrame) -> DataFrame:
    """Findings with ``label`` 1 for issuers' formats and named credentials, 0 for plain words, else null."""
    candidate = F.col("candidate")
    plain = candidate.rlike(PLAIN)
    return found.withColumn("label", F.when(candidate.rlike(ISSUED), 1.0)
                            .when(F.col("before").rlike(NAMED) & ~plain, 1.0).when(plain, 0.0))


def shared_out(counts: dict[str, int], size: int) -> dict[str, int]:
    """How many of each format to take: equal shares of ``size``, and what small formats leave goes to larger ones."""
    shares: dict[str, int] = {}
    for i, (name, n) in enumerate(sorted(counts.items(), key=lambda item: item[1])):
        shares[name] = min(n, (size - sum(shares.values())) // (len(counts) - i))
    return shares


def training_sample(labelled: DataFrame, size: int = SAMPLE) -> DataFrame:
    """At most ``size`` findings of each label, 0 and 1, with rare issuers' formats among them."""
    candidate = F.col("candidate")
    known = labelled.where("label IN (0, 1)").withColumn(
        "format", F.when(candidate.rlike(ISSUED), F.regexp_extract(candidate, PREFIX, 0)).otherwise(""))
    counts: dict[float, dict[str, int]] = {}
    for row in known.groupBy("label", "format").agg(F.count("*").alias("n")).collect():
        counts.setdefault(row.label, {})[row.format] = row.n
    chosen = known.limit(0)
    for label, formats in sorted(counts.items()):
        for name, n in sorted(shared_out(formats, size).items()):
            part = known.where((F.col("label") == label) & (F.col("format") == name))
            chosen = chosen.union(part.orderBy(F.xxhash64("finding", F.lit(SEED))).limit(n))
    return chosen.drop("format")


def fit_forest(labelled: DataFrame) -> PipelineModel | None:
    """Random forest over labelled findings with features, or None if they are all of one kind."""
    chosen = stored(training_sample(labelled), "labelled-findings")
    if chosen.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=["path", "word_before", "word_after"], outputCol="names", numFeatures=HASHED)
    columns = VectorAssembler(inputCols=["length", "changes", "digits", "coverage", "names"], outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return Pipeline(stages=[hasher, columns, forest]).fit(chosen)


def judged_findings(docs: DataFrame, words: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate with ``probability``, its chance to be a secret.

    ``labelled`` are findings with features and a label of 0 or 1; by default
    the self-evident ones of ``docs``. If they are all of one kind, nothing can
    be learned and labels decide: unlabelled candidates count as secrets. Those
    in an issuer's format are certain, with or without a forest. Null and empty
    texts have no candidates. Rows that repeat an id and text repeat their
    findings. Only doc_id, text and source are read.
    """
    found = stored(findings(docs).withColumn("finding", F.monotonically_increasing_id()), "findings")
    found = stored(self_evident(with_features(found, words)), "findings-with-features")
    forest = fit_forest(found if labelled is None else labelled)
    issued = F.col("candidate").rlike(ISSUED)
    if forest is None:
        return found.withColumn("probability", F.when(issued, 1.0).otherwise(F.coalesce("label", F.lit(1.0))))
    from pyspark.ml.functions import vector_to_array

    judged = vector_to_array("probability")[1]
    return (forest.transform(found).withColumn("probability", F.when(issued, 1.0).otherwise(judged))
            .drop("names", "features", "rawPrediction", "prediction"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in ``documents``: where it stands and how sure that is; of itself only a digest."""
    found = judged_findings(read_table(spark, folder, "documents"), dictionary(spark))
    return (found.where(F.col("probability") >= LIKELY)
            .select("doc_id", "nth", "start", F.length("candidate").alias("length"),
                    F.sha2("candidate", 256).alias("secret_sha256"), "word_before", "probability"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their columns; secrets in the text are replaced and n_chars counts what is there then."""
    found = judged_findings(docs, dictionary(docs.sparkSession)).where(F.col("probability") >= LIKELY)
    hits = found.groupBy(F.col("key").alias("hit_key")).agg(F.collect_set("nth").alias("hit_nth"))
    parts = F.split(docs["text"], CANDIDATE, -1)
    kept = F.regexp_extract_all(docs["text"], F.lit(CANDIDATE), F.lit(0))
    hidden = F.transform(kept, lambda c, i: F.when(F.array_contains(hits["hit_nth"], i), REPLACEMENT).otherwise(c))
    clean = F.array_join(F.transform(F.arrays_zip(parts.alias("part"), hidden.alias("found")), lambda x: F.concat(
        x["part"], F.coalesce(x["found"], F.lit("")))), "")
    text = F.when(hits["hit_key"].isNotNull(), clean).otherwise(docs["text"])
    joined = docs.join(hits, document_key(docs) == hits["hit_key"], "left")
    columns = {"text": text, "n_chars": F.when(hits["hit_key"].isNotNull(), F.length(text)).otherwise(docs["n_chars"])}
    return joined.select(*[columns.get(c, docs[c]).alias(c) for c in docs.columns])
