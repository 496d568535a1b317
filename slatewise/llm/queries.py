"""Run the operators with production settings on a directory containing ``documents``, ``labels`` and ``embeddings``.

Vocabularies are loaded from ``tokenizer_dir``, which defaults to the directory given by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.llm import mixing
from slatewise.llm.likelihood import fit_subword_model
from slatewise.llm.neighbours import VantageIndex
from slatewise.llm.packing import pack_documents
from slatewise.llm.passages import find_passages
from slatewise.llm.simhash import near_duplicate_components
from slatewise.llm.token_store import write_token_store
from slatewise.llm.tokenizing import get_vocabulary_path
from slatewise.llm.top_scores import top_inner_products
from slatewise.llm.toxicity import ClassifierChain, fit_classifier_chain
from slatewise.llm.words import word_count

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

# Documents at or above this probability are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# DuckDB SQL equivalent of ``highest_inner_products``.
HIGHEST_INNER_PRODUCTS_SQL = """
with whole as (
    select distinct vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as components
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scored as (
    select q.vec_id as query_id, c.vec_id, list_dot_product(q.components, c.components)::bigint as score
    from whole q join whole c on q.vec_id != c.vec_id
    where q.vec_id % 100 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored
qualify rank <= 10
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_likelihoods(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword model trained on an 80% split, and flag the held-out 20%."""
    docs = read(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    ).eqNullSafe(1)
    scores = fit_subword_model(
        docs.filter(~is_held_out), get_vocabulary_path(PIECES, tokenizer_dir)
    ).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def plan_standard_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, a budget of 150% of all words, and at most 2x upsampling."""
    return mixing.plan_mix(
        mixing.with_cyclic_weights(sizes, (3, 1, 2)), budget=1.5, max_rate=2
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences stratified by source. Each piece includes its token ids and their CRC."""
    pieces = pack_documents(
        docs,
        get_vocabulary_path(BYTE_BPE, tokenizer_dir),
        sequence_length=2048,
        end_id=1,
    )
    placement_cols = ["doc_tokens", "sequence_id", "offset", "source", "occurrence"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece in the packed sequences."""
    return build_training_pieces(
        read(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours, by inner product, for each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return VantageIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_passages(read(spark, data_dir, "documents"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 integer inner products for each vector whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10, scale=1024
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    return near_duplicate_components(
        read(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two label categories: junk (low quality) followed by toxic."""
    labels = read(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality as junk", "toxic"
    )
    return fit_classifier_chain(
        read(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity flag and per-category probabilities for every document."""
    scores = fit_toxicity_chain(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    is_toxic = (F.col("toxic_probability") >= TOXICITY_THRESHOLD).alias("toxic")
    return scores.select("doc_id", is_toxic, "toxic_probability", "junk_probability")
