"""Quality rules over documents, with lines that a host repeats across its documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.session import checkpoint_root

SYMBOLS = "[#*$%&|<>]"

#: One blank, for regular expressions.
BLANK = r"[\x20\x09-\x0D]"

#: Words in the windows that are searched for repetition inside a document.
WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"{BLANK}+"), lambda w: w != "")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside windows of five that occur twice or more in the text."""
    size = F.size(words)

    def hashed(w: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
        return F.array_sort(F.transform(at, lambda i: F.struct(F.xxhash64(F.slice(w, i, F.lit(WINDOW))).alias("h"), i.alias("at"))))

    def repeated(grams: Column) -> Column:
        """Starts of windows that have an equal neighbour in the order of their hashes."""
        def keep(g: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(grams, j)["h"] == g["h"], F.lit(False))
            return same(i - 1) | same(i + 1)

        return F.array_sort(F.transform(F.filter(grams, keep), lambda g: g["at"]))

    def covered(starts: Column) -> Column:
        """Each window adds its words up to the next window's start."""
        own = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    return F.when(size > WINDOW, _let(_let(_let(words, hashed), repeated), covered)).otherwise(0)


def judge_documents(
    docs: DataFrame,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    min_line_docs: int = 10,
    min_left: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the counts and verdicts of every document, by built-in functions only.

    A document fails at once with fewer than ``min_words`` words or too many words in
    repeated windows. Otherwise its lines decide: a line (in lower case, without outer
    blanks) that more than ``min_line_docs`` different documents of a host hold is page
    furniture, however large the host is. A document that keeps less
    than ``min_left`` of its characters without such lines is rejected. Exact copies of a
    document count once, so copying a page does not turn its text into furniture.

    Null texts have no words and fail. Documents of a null host share one host. Repeated
    rows get equal results.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    seen = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col(host_col)), F.lit(""))).alias("host"),
        F.xxhash64(F.lit(0), text).alias("copy"),
        text.alias("text"),
    ).withColumn("row", F.xxhash64("id", "copy"))
    measured = seen.select(
        "id",
        "row",
        "text",
        (F.length("text") - F.regexp_count("text", F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).cast("long").alias("r"))).alias("w"),
    ).select("id", "row", "text", F.col("w.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("w.r").alias("n_repeat_words"))

    norm = lambda x: F.xxhash64(F.lower(F.trim(x)))
    of_doc = seen.select(
        "host", "copy", "row", F.explode(F.transform(lines, lambda x: F.struct(norm(x).alias("line"), F.length(x).alias("chars")))).alias("x")
    )
    of_doc = of_doc.select("host", "copy", "row", "x.line", "x.chars").checkpoint()
    different = of_doc.select("host", "line", "copy").distinct()
    common = different.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > min_line_docs)
    common = common.select("host", "line", F.lit(True).alias("common"))
    left = of_doc.join(common, ["host", "line"], "left").groupBy("row").agg(
        (F.sum(F.when(F.col("common"), 0).otherwise(F.col("chars"))) / F.sum("chars")).alias("share_left"),
        F.collect_set(F.when(F.col("common"), F.col("line"))).alias("furniture"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    share = F.coalesce("share_left", F.lit(0.0))
    own_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("furniture", norm(x)))
    cleaned = F.when(F.size("furniture") > 0, F.array_join(own_lines, "\n")).otherwise(F.col("text"))
    return measured.join(left, "row", "left").select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (share >= min_left)).alias("kept"), share.alias("share_left"), cleaned.alias("cleaned"),
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("id", "doc_id").drop("cleaned")
