"""Finding licence texts and notices in documents, in SQL functions alone.

Documents and templates are cut into overlapping windows of words. Windows that agree in a MinHash
band name a template and the place where it would lie, and that place is then verified by the exact
share of the template's shingles it contains. Texts are read once and never shuffled.

Shingles are pairs of words, because the shortest notices have only three. A window has four
shingles and one starts at every second word, so any three shingles in a row lie in one window. If
a text has three shingles in a row from a template, or both of a template of two, one of its windows
and one of the template's therefore have a Jaccard similarity of at least one half.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_to_parquet

WINDOW_WORDS = 5
STRIDE = 2
ROWS_PER_BAND = 2
MIN_SIMILARITY = 0.5
_SHINGLE_COLUMNS = [f"shingle_{place}" for place in range(WINDOW_WORDS - 1)]


def bands_needed(miss_probability: float) -> int:
    """The fewest bands with which two windows of the least similarity collide often enough."""
    return math.ceil(
        math.log(miss_probability) / math.log(1 - MIN_SIMILARITY**ROWS_PER_BAND)
    )


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    firsts, seconds = (F.slice(words, start, count) for start in (1, 2))
    return F.zip_with(
        firsts, seconds, lambda first, second: F.concat_ws(" ", first, second)
    )


def _word_at(place: int) -> Column:
    return F.get("words", F.col("start") + place)


def _explode_windows(rows: DataFrame) -> DataFrame:
    """A row for the ``start`` of each window of ``words`` that has three words or more."""
    last = F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), last, F.lit(STRIDE)))
    return rows.select("*", starts.alias("start")).filter(_word_at(2).isNotNull())


def _compute_lsh_buckets(windows: DataFrame, bands: int) -> DataFrame:
    """A row for the ``bucket`` of each band of each window's MinHash signature."""
    shingles = [
        F.when(
            _word_at(place + 1).isNotNull(),
            F.xxhash64(_word_at(place), _word_at(place + 1)),
        ).alias(name)
        for place, name in enumerate(_SHINGLE_COLUMNS)
    ]
    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    filled = [F.coalesce(name, _SHINGLE_COLUMNS[0]) for name in _SHINGLE_COLUMNS]
    minima = [
        F.least(
            *(
                F.xxhash64(shingle, F.col("band") * ROWS_PER_BAND + row)
                for shingle in filled
            )
        )
        for row in range(ROWS_PER_BAND)
    ]
    hashed = windows.select("*", *shingles).select("*", band)
    return hashed.select(
        *windows.columns, *_SHINGLE_COLUMNS, F.xxhash64(*minima).alias("bucket")
    )


def _find_candidates(
    texts: DataFrame, templates: DataFrame, bands: int, share: float
) -> DataFrame:
    """The stretches of text in which a band collision says that a template may lie."""
    index = _compute_lsh_buckets(
        _explode_windows(templates.select("template", "words")), bands
    ).select(
        "bucket",
        "template",
        F.col("start").alias("into"),
        F.size("words").alias("length"),
        *(F.col(name).alias(f"wanted_{name}") for name in _SHINGLE_COLUMNS),
    )
    # With so many bands, windows that share just one common pair of words often collide too.
    own = list(map(F.col, _SHINGLE_COLUMNS))
    shared = sum(
        F.when(F.col(f"wanted_{name}").isin(own), 1).otherwise(0)
        for name in _SHINGLE_COLUMNS
    )
    # Two shingles in a row are three words of a template; other windows need no signature.
    vocabulary = [
        row[0] for row in templates.select(F.explode("words")).distinct().collect()
    ]
    known = [_word_at(place).isin(vocabulary) for place in range(WINDOW_WORDS)]
    promising = known[2] & (known[1] & (known[0] | known[3]) | known[3] & known[4])
    slack = F.ceil(F.col("length") * (1 - share)).cast("int") + WINDOW_WORDS
    begin = F.greatest(F.col("start") - F.col("into") - slack, F.lit(0))
    stretch = F.array_join(
        F.slice("words", begin + 1, F.col("length") + 2 * slack), " "
    )
    return (
        _compute_lsh_buckets(_explode_windows(texts).filter(promising), bands)
        .join(F.broadcast(index), "bucket")
        .filter(shared >= 2)
        .select("doc_id", "template", begin.alias("begin"), stretch.alias("stretch"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, share: float
) -> DataFrame:
    """The candidates that contain enough of their template, and the words that it spans there."""
    wanted = templates.select(
        "template",
        "license",
        F.array_distinct(_build_shingles(F.col("words"))).alias("wanted"),
    )
    pairs = candidates.withColumn("found", _build_shingles(F.split("stretch", " ")))
    pairs = pairs.join(F.broadcast(wanted), "template")
    shared = pairs.withColumn("shared", F.array_intersect("found", "wanted"))
    first, last = (
        F.array_position("found", F.try_element_at("shared", F.lit(n))) for n in (1, -1)
    )
    return shared.select(
        "doc_id",
        "license",
        "template",
        (F.size("shared") / F.size("wanted")).alias("containment"),
        (F.col("begin") + first - 1).alias("start_word"),
        (F.col("begin") + last + 1).alias("end_word"),
    ).filter(F.col("containment") >= share)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-5,
    index_words: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document id and template that it contains.

    ``templates`` has a unique name in ``template``, a ``license`` and a ``text``. The result has
    ``doc_id``, the first two, the ``containment`` of the best and earliest occurrence with its
    ``start_word`` and exclusive ``end_word``, and ``is_best``: whether no overlapping match has a
    higher containment, as that of another version of the licence might. Texts are compared as
    lower-case words. Null or empty texts, and templates below three words, match nothing. Rows that
    share an id, or have none, count as one document.

    The bands are chosen so that an occurrence is missed with at most ``miss_probability``. About
    ``index_words`` of templates are broadcast at a time; more take several scans of the documents.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), _tokenize(text_col).alias("words")
    )
    named = templates.select("template", "license", _tokenize("text").alias("words"))
    usable = checkpoint_to_parquet(
        named.filter("size(words) >= 3 AND template IS NOT NULL").distinct()
    )
    scans = (usable.agg(F.sum(F.size("words"))).first()[0] or 0) // index_words + 1
    bands = bands_needed(miss_probability)
    groups = [
        usable.filter(F.pmod(F.xxhash64("template"), scans) == n) for n in range(scans)
    ]
    found = [
        _verify_candidates(
            _find_candidates(texts, group, bands, min_containment),
            group,
            min_containment,
        )
        for group in groups
    ]
    order = [
        (-F.col("containment")).alias("lack"),
        "start_word",
        "end_word",
        "containment",
    ]
    matches = (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "license", "template")
        .agg(F.min(F.struct(*order)).alias("match"))
    )
    own = F.col("match")

    def beats(other: Column) -> Column:
        overlaps = (other.start_word < own.end_word) & (own.start_word < other.end_word)
        return overlaps & (other.containment > own.containment)

    rivals = F.collect_list("match").over(Window.partitionBy("doc_id"))
    return matches.withColumn("rivals", rivals).select(
        "doc_id",
        "license",
        "template",
        "match.containment",
        "match.start_word",
        "match.end_word",
        (~F.exists("rivals", beats)).alias("is_best"),
    )
