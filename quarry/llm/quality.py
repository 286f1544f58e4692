"""Quality rules whose cutoffs follow the data: each language and source sets its own thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import let
from quarry.session import stored

BLANKS = " \t\n\x0b\f\r"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _covered_words(windows: Column) -> Column:
    """Words inside any window that occurs twice or more, from the hashes of the windows in text order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(all_: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(all_, lambda w, k: (w["h"] == F.get(all_, k - 1)["h"]) | (w["h"] == F.get(all_, k + 1)["h"])
                     ), lambda w: w["i"]))

    def add(state: Column, i: Column) -> Column:
        return F.struct((i + WINDOW).alias("end"),
                        (state["words"] + i + WINDOW - F.greatest(i, state["end"])).alias("words"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(let(placed, repeated), start, add, lambda state: state["words"].cast("long"))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that the text holds twice or more.

    Texts without a repeated window, nearly all, are told by counting distinct hashes.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _covered_words(hashes))
    return let(words, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows(w), count)))


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _length_without(text, BLANKS).cast("long").alias("word_chars"),
        (F.length(text) - _length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        let(lines, F.size).cast("long").alias("n_lines"),
        (F.length(text) - _length_without(text, "!")).cast("long").alias("n_shouts"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_stutters")))


# What is measured of a document, and the least distance above its group's median that counts as unusual.
MEASURES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "shouts": ("n_shouts / greatest(n_words, 1)", 0.3),
    "stutters": ("n_stutters / greatest(n_words, 1)", 0.2),
    "dup_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.4),
}
SPREADS = 6          # quartile distances above the median, where that is more
OWN_WEIGHT = 200     # documents at which a group's own limit weighs as much as its language's


def _limit(sketch: Column, least: float) -> Column:
    middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
    return middle + F.greatest(F.lit(least), SPREADS * (high - middle))


def thresholds(measured: DataFrame) -> DataFrame:
    """(lang, source, a limit per measure), from quantile sketches per language and source.

    A limit is the mean of the source's own and the whole language's, weighted by the
    source's number of documents against ``OWN_WEIGHT``. The language's sketches are those of
    its sources merged; one pass over the documents makes both.
    """
    own = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    sketches = own.join(whole, own["lang"].eqNullSafe(whole["lang"])).drop(whole["lang"])
    return sketches.select("lang", "source", *[
        ((F.col("n") * _limit(F.col(m), least) + OWN_WEIGHT * _limit(F.col(f"all_{m}"), least))
         / (F.col("n") + OWN_WEIGHT)).alias(f"max_{m}")
        for m, (_, least) in MEASURES.items()])


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
           source_col: str = "source") -> DataFrame:
    """One row per input row: its id, the counts of ``text_counts``, base_failed and kept.

    ``base_failed`` marks texts of under 20 words and those with over 30 % of their words in
    repeated windows. Others are kept unless a measure exceeds the limit of their language
    and source. Null languages and sources form groups of their own; a null text counts as
    empty. Rows are judged one by one, so repeated rows and null ids have equal results.
    """
    counted = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                          text_counts(F.col(text_col)).alias("counts")).select("id", "lang", "source", "counts.*")
    measured = stored(counted, "counts").withColumns({m: F.expr(share) for m, (share, _) in MEASURES.items()})
    limits = thresholds(measured).withColumnsRenamed({"lang": "l", "source": "s"})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & usual).alias("kept"), *MEASURES))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether it is kept."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
