"""Quality rules for texts, and lines that many documents of one source share.

Lines are hashed in normal form, and the distinct texts of a source that hold
each line are counted. Lines above the limits are boilerplate and removed. The
quality rules then judge what is left of each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.session import stored

MIN_WORDS = 50
REPEATED_PERCENT = 50
WINDOW = 3
# a line is boilerplate if more texts of one source hold it, and more than this share of them
MAX_TEXTS = 20
MAX_SHARE = 0.002
# a document is depleted if boilerplate leaves less than this share of its words
MIN_LEFT = 0.3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# texts that lose lines are marked in a bitmap of this many bits (8 MB)
FILTER_BITS = 26

SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of other characters than white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more in the text."""
    def marked(ordered: Column) -> Column:
        # windows whose neighbour in hash order is equal, by place
        def twice(item: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i - 1)["hash"] == item["hash"], F.lit(False)) | F.coalesce(
                F.get(ordered, i + 1)["hash"] == item["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, twice), lambda item: item["place"]))

    def covered(places: Column) -> Column:
        # each window adds the words that the one before it doesn't reach
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                           lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"),
                                                 p.alias("last")), lambda s: s["n"])

    def windows(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.size(w) - WINDOW + 1), lambda _, i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("place")))
        return let(F.sort_array(hashes), lambda ordered: covered(marked(ordered)))

    return F.when(F.size(words) > WINDOW, let(words, windows)).otherwise(0)


def normal_line(line: Column) -> Column:
    """A line in lower case without digits, its white space as single spaces.

    Lines with as many digits as letters or more stay as they are: in rows of
    numbers, the digits are what tells lines apart.
    """
    letters, digits = (F.length(F.regexp_replace(line, others, "")) for others in (r"\P{L}+", r"\D+"))
    return F.when(line.rlike(r"\d") & (digits >= letters), line).otherwise(
        F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " ")))


def host_of(docs: DataFrame) -> Column:
    """The source that a document's lines are counted under; never null, as null is a host of its own."""
    return F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit(""))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, and its lines as (hash of the normal form, words, place).

    A null text counts as empty. Places count blank lines too, which are left out.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("place"))),
                     lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select("doc_id", host_of(docs).alias("host"), text.alias("text"), words_of(text).alias("words"),
                        lines.alias("lines"))
            .select("doc_id", "host", F.xxhash64("text").alias("text_hash"),
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines.line"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                    F.transform("lines", lambda x: F.struct(
                        F.xxhash64(normal_line(x["line"])).alias("line_hash"),
                        F.size(words_of(x["line"])).alias("line_words"), x["place"].alias("place"))).alias("lines")))


def boilerplate_lines(measured: DataFrame, max_texts: int = MAX_TEXTS, max_share: float = MAX_SHARE) -> DataFrame:
    """(host, line_hash) of the lines in more distinct texts of a host than both limits allow.

    Whole copies of a text count once, among the texts with a line and among all
    texts of the host. So copying a document neither makes its lines boilerplate
    nor hides those of other texts.
    """
    lines = (measured.select("host", "text_hash", F.explode("lines.line_hash").alias("line_hash")).distinct()
             .groupBy("host", "line_hash").agg(F.count("*").alias("n_texts")).where(F.col("n_texts") > max_texts))
    hosts = measured.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("of_texts"))
    return lines.join(hosts, "host").where(F.col("n_texts") > max_share * F.col("of_texts")).select("host", "line_hash")


def fails(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short or repeats itself too much."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > REPEATED_PERCENT * n_words)


def among(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text_hash is one of ``keys``, and a few others; no row passes through a shuffle."""
    bit = F.pmod("text_hash", F.lit(1 << FILTER_BITS))
    parts = (keys.select(F.shiftright(bit, 15).alias("part"), (bit % (1 << 15)).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    at = (bit % (1 << 15)).cast("int")
    byte = F.conv(F.hex(F.substring(parts["bits"], F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return docs.join(F.broadcast(parts), (F.shiftright(bit, 15) == parts["part"]) & marked, "left_semi")


def shortened(docs: DataFrame, measured: DataFrame) -> DataFrame:
    """What is left of the texts that lose lines: host, text_hash, n_boilerplate_words, repeats_left, shortened_text."""
    key = ["host", "text_hash"]
    # copies of a text in one host lose the same lines
    lost = stored(measured.select(*key, F.inline("lines")).join(boilerplate_lines(measured), ["host", "line_hash"])
                  .groupBy(*key).agg(F.collect_set(F.struct("place", "line_words")).alias("lost")), "lost-lines")
    keyed = docs.select(host_of(docs).alias("host"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    texts = among(keyed, lost).groupBy(*key).agg(F.first("text").alias("text"))
    n_lost = F.aggregate("lost", F.lit(0).cast("long"), lambda n, line: n + line["line_words"])
    remaining = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("lost.place", i)), "\n")
    return (texts.join(lost, key).select(*key, n_lost.alias("n_boilerplate_words"), remaining.alias("shortened_text"))
            .withColumn("repeats_left", repeated_words(words_of(F.col("shortened_text")))))


def verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs``, which has doc_id, text and source; other columns are not read.

    ``base_failed`` tells whether the whole text fails the rules. A text is
    ``kept`` if it passes them, and if what boilerplate leaves of it passes them
    too and holds enough of its words. That rest is ``shortened_text``, null for
    texts that lose no line. A null source is a host of its own. Texts that are
    null or without words fail the rules.
    """
    measured = stored(text_measures(docs), "measures")
    n_lost = F.coalesce("n_boilerplate_words", F.lit(0))
    left = F.col("n_words") - n_lost
    failed = fails(F.col("n_words"), F.col("n_repeat_words"))
    kept = (~failed & ~fails(left, F.coalesce("repeats_left", "n_repeat_words")) & (left >= MIN_LEFT * F.col("n_words")))
    return (measured.drop("lines").join(shortened(docs, measured), ["host", "text_hash"], "left")
            .select("doc_id", "host", "text_hash", *MEASURES, n_lost.alias("n_boilerplate_words"),
                    failed.alias("base_failed"), kept.alias("kept"), "shortened_text"))


def judged(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row as in ``verdicts``, with its text without boilerplate lines.

    Other lines, blank ones too, stay in ``remaining_text`` as they are and in order.
    """
    key = ["host", "text_hash"]
    found = verdicts(docs).drop("doc_id").dropDuplicates(key)
    keyed = docs.select("doc_id", host_of(docs).alias("host"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    return (keyed.join(found, key)
            .select("doc_id", *MEASURES, "n_boilerplate_words", "base_failed", "kept",
                    F.coalesce("shortened_text", "text").alias("remaining_text")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return verdicts(read_table(spark, folder, "documents")).drop("host", "text_hash", "shortened_text")
