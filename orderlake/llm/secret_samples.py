"""Generate synthetic training samples for the secret scanner from an unlabelled corpus.

Ordinary identifiers are built from words in the corpus, so the scanner learns its languages.
Random strings are hash digests in common key encodings, so no real secrets are needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import hash_sample_filter
from orderlake.session import checkpoint_to_parquet

# Common identifier words, included regardless of the corpus.
COMMON_WORDS = """
abstract access account action adapter address application argument array async attribute
authentication background base buffer builder button cache callback channel check child class client
column command component config connection container content context controller convert count create
current customer data database debug default delete description directory display document download
element enable engine error event exception execute export factory field file filter format function
get global group handler header height helper http image implementation import index information
initialize input instance interface internal item java json key label language layout length library
link list listener load local manager mapping maximum message method minimum model module name
network number object offset option order output package parameter parser path policy position
process product project property provider proxy public query queue read register remove request
resource response result retry schema search security server service session set size source start
state static status storage stream string system table target task template test thread timeout
transaction type update user util validate value version view width window with worker write
""".split()
# Number of copies of COMMON_WORDS to generate samples from, each treated as one document.
_COMMON_WORD_LISTS = 60


def _build_identifiers(
    first: Column, second: Column, third: Column, seed: Column
) -> list[Column]:
    """Format three words as plain words, common identifier styles, paths and numeric variants."""
    number = F.pmod(seed, F.pow(10, 1 + F.pmod(F.xxhash64(seed), 4)).cast("long"))
    words = [F.lower(word) for word in (first, second, third)]
    return [
        first,
        second,
        F.upper(first),
        F.concat(*words),
        F.concat(words[0], F.initcap(second), F.initcap(third)),
        F.concat(F.initcap(first), F.initcap(second), number.cast("string")),
        F.concat_ws("_", *words),
        F.upper(F.concat_ws("_", *words)),
        F.concat_ws("-", words[0], number, words[1]),
        F.concat_ws("/", F.lit(""), words[0], words[1], number),
        F.pmod(seed, 10**16).cast("string"),
    ]


def _build_random_strings(seed: Column) -> list[Column]:
    """Encode a digest of ``seed`` as hex (both cases), base64, URL-safe base64 and base36."""
    digest = F.sha2(seed, 256)
    base64 = F.base64(F.unhex(F.left(digest, F.lit(60))))
    base36 = F.concat(
        *(F.conv(F.substring(digest, pos, 15), 16, 36) for pos in (1, 16, 31))
    )
    return [
        F.left(digest, F.lit(24)),
        F.upper(F.left(digest, F.lit(24))),
        base64,
        F.translate(base64, "+/", "-_"),
        F.translate(base64, "+/", ""),
        base36,
        F.lower(base36),
    ]


def build_labelled_samples(
    docs: DataFrame,
    *,
    text_col: str = "text",
    max_docs: int = 1_000,
    words_per_doc: int = 60,
) -> DataFrame:
    """Build (``token``, ``is_random``) rows, with one ordinary and one random sample per word.

    Uses ``COMMON_WORDS`` plus excerpts of up to ``words_per_doc`` words from at most ``max_docs``
    hash-sampled documents. An empty corpus uses only ``COMMON_WORDS``.
    """
    text = F.col(text_col)
    excerpt_chars = 12 * words_per_doc
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - excerpt_chars, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    sampled = docs.filter(
        text.isNotNull() & hash_sample_filter(F.xxhash64(text), max_docs, docs.count())
    )
    words = F.regexp_extract_all(
        F.substring(text, start, excerpt_chars), F.lit(r"(?U)\b\p{L}{2,30}\b"), 0
    )
    doc_words = sampled.select(
        F.slice(words, 1, words_per_doc).alias("words")
    ).distinct()
    doc_words = checkpoint_to_parquet(
        doc_words.withColumn("id", F.xxhash64("words")).orderBy("id").limit(max_docs)
    )
    common_words = F.split(F.lit(" ".join(COMMON_WORDS)), " ").alias("words")
    word_lists = doc_words.union(
        docs.sparkSession.range(0, _COMMON_WORD_LISTS, 1, 1).select(common_words, "id")
    )
    exploded = word_lists.select(
        "id", "words", F.posexplode("words").alias("place", "first")
    )
    seed = F.xxhash64("id", "place")

    def sample_index(salt: int, num_choices: Column | int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(salt)), num_choices).cast("int")

    def sample_choice(salt: int, choices: list[Column]) -> Column:
        return F.elt(sample_index(salt, len(choices)) + 1, *choices)

    second, third = (
        F.get("words", sample_index(salt, F.size("words"))) for salt in (0, 1)
    )
    triples = exploded.select(
        "id", "place", "first", second.alias("second"), third.alias("third")
    )
    ordinary_token = sample_choice(
        2, _build_identifiers(*map(F.col, ("first", "second", "third")), seed)
    )
    random_token = sample_choice(3, _build_random_strings(seed.cast("string")))
    pairs = triples.select(
        ordinary_token.alias("ordinary"), random_token.alias("random")
    )
    return pairs.selectExpr(
        "stack(2, ordinary, false, random, true) AS (token, is_random)"
    )
