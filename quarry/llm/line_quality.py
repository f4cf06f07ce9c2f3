"""Line-first quality rules: bad lines go, then documents that lost too much text.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

MIN_WORDS = 50
#: Documents losing more than this share of their characters with the bad lines are rejected.
MAX_LOST_SHARE = 0.3
#: Symbols and doubled marks that prose uses rarely. A line fails with more than one per three words.
ODD_MARKS = r"[#*$%&<>{}=~^\\]+|[!?]{2,}"
#: What separates the entries of a menu. A line fails with three or more, at least one per six words.
MENU_MARKS = r"(?<!\S)[|»›•·>/]+(?!\S)"
#: Whole lines that lead elsewhere.
NAVIGATION_LINE = (
    r"(?i)^\W*(home|menu|next( page)?|previous( page)?|back( to top)?|search|log ?in|log ?out|sign ?(in|up)|register"
    r"|read more|share( this)?|print|skip to (main )?content)\W*$"
)
#: Phrases of notices; they count in lines of up to 30 words.
BOILERPLATE_PHRASE = (
    r"(?i)\b(all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|uses? cookies"
    r"|(enable|requires?) javascript|subscribe to our newsletter|lorem ipsum)\b"
)

_WORD = r"[^ \x09-\x0D]+"


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule."""
    words = F.regexp_count(line, F.lit(_WORD))
    menu = F.regexp_count(line, F.lit(MENU_MARKS))
    punctuation = F.regexp_count(line, F.lit(ODD_MARKS)) * 3 > words
    navigation = ((menu >= 3) & (menu * 6 >= words)) | line.rlike(NAVIGATION_LINE)
    return punctuation | navigation | ((words <= 30) & line.rlike(BOILERPLATE_PHRASE))


def _repeated_words(words: str) -> Column:
    """How many words lie in a window of three words that the list ``words`` has twice or more.

    Windows are sorted by hash, which brings equal ones together. In order of position, each
    repeated window then adds the words that the next one does not cover.
    """
    windows = "transform(slice(w, 1, greatest(size(w) - 2, 0)), (x, i) -> struct(xxhash64(x, get(w, i + 1), get(w, i + 2)) as h, i as at))"
    places = "sort_array(transform(filter(s, (x, i) -> x.h <=> get(s, i - 1).h or x.h <=> get(s, i + 1).h), x -> x.at))"
    covered = "aggregate(transform(p, (x, i) -> least(3, coalesce(get(p, i + 1) - x, 3))), 0L, (n, x) -> n + x)"
    # Each list is bound to a name, so that it is made once however Spark moves the expression.
    return F.expr(f"transform(transform(transform(array({words}), w -> sort_array({windows})), s -> {places}), p -> {covered})[0]")


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """``docs`` with measures of each whole text, its ``cleaned`` text and the verdict ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    text as it came. ``base_failed`` marks texts of fewer than MIN_WORDS words and those with more
    than half of the words in repeated windows. Others are kept unless the lines that fail hold more
    than ``max_lost_share`` of their characters. A null text counts as empty and is rejected. All
    rows and other columns stay; columns with the names of these results are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    split = docs.withColumn("__words", F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "")).withColumn(
        "__lines", F.filter(lines, lambda line: line.rlike(_WORD))
    )
    measured = (
        split.withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words("__words"))
        .withColumn("cleaned", F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.char_length(text) - F.char_length("cleaned")
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (lost <= max_lost_share * F.char_length(text)))
        .drop("__words", "__lines")
    )


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    found = clean_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
