"""Score documents for toxicity with a k-nearest-neighbours classifier over labelled examples.

A text's terms are its lower-cased words and their stems. Abuse is typically a few words in a long
text, so similarity over all terms would mostly reflect topic or language. Vectors therefore have a
dimension for each term that is informative of the label, and pool all others into one
out-of-vocabulary dimension, which keeps an isolated word in a long text from looking like abuse.
Weights are TF-IDF, with document frequencies from the whole corpus. Each document's nearest
examples by exact cosine similarity cast a similarity-weighted vote. A sigmoid fitted to the
examples' leave-one-out votes turns the vote into a probability (Platt scaling), and the neighbours
and terms are returned as evidence. Text is the only column of a row that affects its score.

Edge cases: a null or empty text has no neighbours and is scored as a vote of 0. Every input row has
an output row, including duplicates. Labels that are null or match no document are ignored, and a
text with conflicting labels counts once, as toxic. Examples with identical vectors share their
top-k positions equally; other ties are broken by term order. With no toxic examples, every score
is 0.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    expr,
    row_number,
    size,
    xxhash64,
)

from hourlake.llm.block_max import BlockMaxIndex
from hourlake.llm.documents import DOC_ID, KEY, TEXT, read_documents, drop_rejected
from hourlake.llm.tasks import Batches, slice_by_size, map_batches, map_texts
from hourlake.scratch import materialize
from hourlake.sources.tables import read_table

THRESHOLD = 0.3

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6)
_CHUNK_BYTES = 2**19
# The exponent on cosine similarity in a neighbour's weight, and the weight of the non-toxic prior.
_SHARPNESS, _STANDING_VOTE = 3, 0.25

_TERM_COUNTS_TYPE = pa.struct(
    {"terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)
_TERM_STATS_SCHEMA = pa.schema(
    {"term": pa.string(), "texts": pa.int64(), "toxic": pa.int64()}
)
_VOTE_SCHEMA = pa.schema(
    {"vote": pa.float64(), "toxic": pa.int64(), "texts": pa.int64()}
)
_NEIGHBOUR_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "texts": pa.int64(),
        "toxic": pa.int64(),
        "cosine": pa.float64(),
    }
)
_SCORE_SCHEMA = pa.schema(
    {
        "key": pa.struct({"doc_id": pa.int64(), "digest": pa.int64()}),
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityConfig:
    """Size limits and hyperparameters for the broadcast model.

    Examples are sampled from the labelled documents by hash, until there are ``max_examples`` or
    their vectors have ``max_postings`` entries. At most ``max_terms`` terms are selected: those at
    least ``min_lift`` times as common in toxic as in non-toxic examples, with a G statistic of at
    least ``min_evidence``. The default ``min_evidence`` corresponds to p = 0.0001.
    """

    neighbours: int = 10
    max_examples: int = 40_000
    max_postings: int = 2_000_000
    max_terms: int = 5_000
    min_lift: float = 10.0
    min_evidence: float = 15.14


@dataclass(frozen=True)
class _Model:
    """A fitted k-NN model, where ``seats`` is k.

    ``voters`` has one row per indexed vector: a representative doc_id, text count and toxic count.
    """

    vocabulary: list[str]
    idf: np.ndarray
    index: BlockMaxIndex
    voters: np.ndarray
    seats: int
    # Platt scaling slope and intercept.
    sigmoid: tuple[float, float] = (0.0, -np.inf)

    def vote(
        self, terms, counts, held_out_index: int = -1, held_out_label: int = 0
    ) -> tuple[float, list]:
        """Return a vector's weighted vote, from 0 to 1, and the neighbours that contributed.

        For a leave-one-out vote, pass the vector index and label of the example to exclude.
        """
        terms = np.array(terms, np.int64)
        term_weights = _normalised_tfidf(
            self.idf, np.zeros_like(terms), terms, np.array(counts)
        )
        indices, cosines = self.index.nearest(terms, term_weights, self.seats + 1)
        candidates = self.voters[indices] - np.outer(
            indices == held_out_index, [0, 1, held_out_label]
        )
        _, text_counts, toxic_counts = candidates.T
        top_k_counts = np.diff(
            np.minimum(np.cumsum(text_counts), self.seats), prepend=0
        )
        vote_weights = top_k_counts * cosines**_SHARPNESS
        vote = (
            vote_weights
            @ (toxic_counts / np.maximum(text_counts, 1))
            / (vote_weights.sum() + _STANDING_VOTE)
        )
        neighbours = zip(
            candidates[top_k_counts > 0].tolist(), cosines[top_k_counts > 0].tolist()
        )
        return float(vote), [(*neighbour, cosine) for neighbour, cosine in neighbours]

    def judge(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> dict:
        (vote, neighbours), (slope, intercept) = self.vote(terms, counts), self.sigmoid
        return {
            "score": float(_logistic(slope * vote + intercept)),
            "terms": [
                self.vocabulary[term] for term in terms if term < len(self.vocabulary)
            ],
            "neighbours": neighbours,
        }


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Score all ``docs``, training on those labelled 0 or 1 in ``labels (doc_id, toxic)``.

    Returns ``key``, ``doc_id``, ``score`` (0 to 1), the document's informative ``terms`` and its
    ``neighbours``, nearest first. Each neighbour has an example's ``doc_id``, the number of
    ``texts`` with the same vector, how many of those are ``toxic``, and the ``cosine`` similarity.
    """
    examples = materialize(
        _sample_examples(docs, labels, settings.max_examples), "examples"
    )
    vocabulary = _select_informative_terms(examples, settings)
    term_counts = map_texts(
        expr(TEXT), partial(_count_terms, vocabulary), _TERM_COUNTS_TYPE, _CHUNK_BYTES
    )
    vectors = docs.select(expr(KEY).alias("key"), term_counts.alias("vector"))
    # With a single term, the count makes no difference to a vector's direction.
    counts_expr = "if(size(vector.terms) = 1, array(1), vector.counts) AS counts"
    vectors = materialize(
        vectors.selectExpr("key", "vector.terms", counts_expr), "vectors"
    )

    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _fit(vectors, examples, vocabulary, settings)
    )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score_vector = cache(broadcast_model.value.judge)
            rows = [
                {
                    "key": row["key"],
                    **score_vector(tuple(row["terms"]), tuple(row["counts"])),
                }
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _SCORE_SCHEMA)

    # Vectors are small but expensive to search, so data size must not set the partition count.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = map_batches(
        vectors.repartition(num_partitions, "key"), score_batches, _SCORE_SCHEMA
    )
    return scored.select("key", "key.doc_id", "score", "terms", "neighbours")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    settings: ToxicityConfig = ToxicityConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` scoring below ``threshold``, unchanged, including duplicates."""
    toxic_docs = score_toxicity(docs, labels, settings).filter(
        col("score") >= threshold
    )
    return drop_rejected(docs, materialize(toxic_docs.select("key"), "toxic"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts. Ids are sampled first to avoid shuffling any other text."""
    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{KEY} AS key", f"{TEXT} AS text")
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(expr(DOC_ID).alias("doc_id"))
        .agg(expr("bool_or(CAST(toxic AS INT) > 0) AS toxic"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("key").alias("key"), bool_or("toxic").alias("toxic"))
    )


def _select_informative_terms(
    examples: DataFrame, settings: ToxicityConfig
) -> list[str]:
    num_texts, num_toxic = examples.selectExpr("count(*)", "count_if(toxic)").first()
    if not 0 < num_toxic < num_texts:
        return []

    def log_likelihood_sql(successes: str, trials: str) -> str:
        return " + ".join(
            f"if({count} > 0, ({count}) * ln(({count}) / ({trials})), 0)"
            for count in (successes, f"{trials} - ({successes})")
        )

    g_statistic = f"""2 * ({log_likelihood_sql("toxic", "texts")}
        + {log_likelihood_sql(f"{num_toxic} - toxic", f"{num_texts} - texts")}
        - ({log_likelihood_sql(f"{num_toxic}", f"{num_texts}")}))"""
    informative_terms = (
        map_batches(
            examples.select("text", "toxic"), _compute_term_stats, _TERM_STATS_SCHEMA
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            f"toxic / {num_toxic} >= {settings.min_lift} * (texts - toxic) / {num_texts - num_toxic}"
        )
        .selectExpr("term", f"{g_statistic} AS evidence")
        .filter(col("evidence") >= settings.min_evidence)
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in informative_terms.take(settings.max_terms)]


def _fit(
    vectors: DataFrame,
    examples: DataFrame,
    vocabulary: list[str],
    settings: ToxicityConfig,
) -> _Model:
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    for term, doc_count in (
        vectors.selectExpr("explode(terms)").groupBy("col").count().collect()
    ):
        doc_frequencies[term] = doc_count
    idf = np.log((1 + vectors.count()) / (1 + doc_frequencies)) + 1

    # Numbering vectors in term order clusters similar ones in a block, which tightens its bounds.
    example_vectors = materialize(
        vectors.join(broadcast(examples.select("key", "toxic")), "key")
        .distinct()
        .withColumn("postings", F.sum(size("terms")).over(Window.orderBy("key.digest")))
        .filter(col("postings") <= settings.max_postings)
        .groupBy("terms", "counts")
        .agg(
            *map(
                expr,
                ("min(key.doc_id) doc_id", "count(*) texts", "count_if(toxic) toxic"),
            )
        )
        .withColumn("number", row_number().over(Window.orderBy("terms", "counts")) - 1),
        "voters",
    )
    table = example_vectors.toArrow().sort_by("number")
    vector_indices = pc.list_parent_indices(table["terms"]).to_numpy()
    terms, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in _TERM_COUNTS_TYPE.names
    )
    index = BlockMaxIndex(
        vector_indices, terms, _normalised_tfidf(idf, vector_indices, terms, counts)
    )
    label_stats = np.column_stack(
        [table[name].to_numpy() for name in ("doc_id", "texts", "toxic")]
    )
    model = _Model(vocabulary, idf, index, label_stats, settings.neighbours)
    return (
        replace(model, sigmoid=_calibrate(example_vectors, model))
        if label_stats[:, 2].any()
        else model
    )


def _calibrate(example_vectors: DataFrame, model: _Model) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to the examples' leave-one-out votes."""
    sc = example_vectors.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)

    def compute_leave_one_out_votes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [
                (
                    broadcast_model.value.vote(
                        row["terms"], row["counts"], row["number"], label
                    )[0],
                    label,
                    n,
                )
                for row in batch.to_pylist()
                for label, n in enumerate([row["texts"] - row["toxic"], row["toxic"]])
                if n
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(votes, pa.struct(_VOTE_SCHEMA))
            )

    partitioned = example_vectors.repartition(sc.defaultParallelism, "number")
    table = map_batches(
        partitioned, compute_leave_one_out_votes, _VOTE_SCHEMA
    ).toArrow()
    broadcast_model.unpersist()
    table = table.sort_by([(name, "ascending") for name in _VOTE_SCHEMA.names])
    return _fit_sigmoid(*(column.to_numpy() for column in table.columns))


def _fit_sigmoid(
    votes: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit a sigmoid by Newton's method. Platt's label smoothing keeps separable fits finite."""
    positives = sample_weights @ labels
    negatives = sample_weights @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _logistic(features @ coefficients)
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
        coefficients += (
            np.linalg.pinv(hessian) @ features.T @ (sample_weights * (targets - probs))
        )
    # With uninformative votes, leave-one-out bias makes the slope negative; fit only the intercept.
    return (
        tuple(coefficients.tolist())
        if coefficients[0] >= 0
        else _fit_sigmoid(0 * votes, labels, sample_weights)
    )


def _logistic(logits):
    return (1 + np.tanh(logits / 2)) / 2


def _normalised_tfidf(
    idf: np.ndarray, vector_indices: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return sublinear TF-IDF weights, L2-normalised per vector."""
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(np.bincount(vector_indices, weights**2))[vector_indices]


def _count_occurrences(texts: pa.Array, vocabulary: list[str] | None = None):
    """Return the terms and a sparse document-term matrix as text indices, term ids and counts.

    Stems are computed once per distinct word. Out-of-vocabulary terms share id ``len(vocabulary)``.
    """
    tokenized = [_WORD.findall(text.lower()) for text in texts.to_pylist()]
    word_lists = pa.array(tokenized, pa.list_(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    forms = [words.dictionary]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms[0], 0, length), "-", ""
        )
        forms.append(
            pc.if_else(pc.greater_equal(pc.utf8_length(forms[0]), length), stems, None)
        )
    if vocabulary is None:
        terms = pa.concat_arrays(forms).drop_null().unique()
    else:
        terms = pa.array(vocabulary, pa.string())

    term_ids = np.stack(
        [pc.index_in(form, terms).fill_null(len(terms)) for form in forms]
    )
    term_ids[np.stack([form.is_null() for form in forms])] = -1
    term_ids = term_ids[:, words.indices.to_numpy()]
    pairs = ((pc.list_parent_indices(word_lists).to_numpy() << 32) + term_ids)[
        term_ids >= 0
    ]
    pairs, counts = np.unique(pairs, return_counts=True)
    return terms, pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _compute_term_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            terms, text_indices, term_ids, _ = _count_occurrences(batch["text"][chunk])
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            doc_counts = [
                np.bincount(ids, minlength=len(terms))
                for ids in (term_ids, term_ids[is_toxic])
            ]
            yield pa.record_batch([terms, *doc_counts], _TERM_STATS_SCHEMA)


def _count_terms(vocabulary: list[str], texts: pa.Array) -> pa.Array:
    _, text_indices, *columns = _count_occurrences(texts, vocabulary)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, fields=list(_TERM_COUNTS_TYPE))


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and evidence, holding out a quarter of ids from training."""
    is_held_out = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"
    training_labels = read_table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    return score_toxicity(read_documents(spark, data_dir), training_labels).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        f"CAST(score >= {THRESHOLD}D AS INT) AS predicted",
        "terms",
        "neighbours.doc_id AS nearest_examples",
    )
