"""License notice detection by an exact set-similarity join, using only Spark SQL functions.

Tokens are word bigrams. Texts are split into overlapping blocks, and a block matches a template if
it contains a given fraction of the template's tokens. Ordering tokens by corpus frequency lets
length, prefix and positional filters prune nearly all block-template pairs before verification,
with no false negatives.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.llm.corpus import prepare_documents
from matinee.llm.license_texts import PHRASES, TEMPLATES
from matinee.sources.scratch import stored

# Matches runs of letters, digits and non-ASCII characters. A-Z must be lowercased first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.8,
    *,
    with_blocks: bool = False,
) -> DataFrame:
    """Label documents by exact matches of ``phrases`` and fuzzy matches of ``templates``.

    Both map a text of two or more words to its label, and phrases are also used as templates. A
    block is twice as long as the longest template and overlaps adjacent blocks by half. Returns one
    row per document:

    - ``doc_id`` and ``n_words``;
    - ``n_base``, the number of exact phrase matches, ``first_word`` and ``last_word``, the start
      positions of the first and last match (null if none), and the phrases' sorted ``base_labels``;
    - the sorted ``labels`` of all matching templates and the highest containment, ``score``;
    - if ``with_blocks`` is set, ``blocks``: every match as ``(start, end, label, containment)``,
      sorted by those fields. The block covers word positions ``[start, end)``.

    A text without words has no labels and a score of 0.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    spark = docs.sparkSession
    label_by_text = {**templates, **phrases}
    bigrams = {text: word_bigrams(text) for text in label_by_text}
    if not bigrams or not all(bigrams.values()):
        raise ValueError(
            "Give at least one template or phrase, each of two or more words."
        )
    vocabulary = {
        pair: n for n, pair in enumerate(sorted(set().union(*bigrams.values())))
    }
    tokens = {
        text: [vocabulary[pair] for pair in bigrams[text]] for text in label_by_text
    }

    vocabulary_df = _create_lookup_table(
        spark,
        "word STRING, next STRING, token INT",
        [(*pair, n) for pair, n in vocabulary.items()],
    )
    scanned = stored(_scan(prepare_documents(docs), vocabulary_df))
    hits = scanned.filter("token IS NOT NULL").select("doc_id", "position", "token")

    exact_matches = _find_phrase_matches(
        hits, [(label, tokens[text]) for text, label in phrases.items()]
    )
    fuzzy_matches = _find_matching_blocks(
        hits,
        [(label, tokens[text]) for text, label in label_by_text.items()],
        containment,
    )
    combined = (
        scanned.filter("position = 0")
        .select("doc_id", "n_words")
        .unionByName(exact_matches, allowMissingColumns=True)
        .unionByName(fuzzy_matches, allowMissingColumns=True)
    )
    base_label = F.when(F.col("start").isNotNull(), F.col("label"))
    block = F.when(
        F.col("block").isNotNull(), F.struct("block", "label", "containment")
    )
    labelled_docs = combined.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count("start").alias("n_base"),
        F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"),
        F.sort_array(F.collect_set(base_label)).alias("base_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(block)).alias("blocks"),
    )
    if not with_blocks:
        return labelled_docs.drop("blocks")
    return labelled_docs.withColumn("blocks", F.transform("blocks", _clamp_to_text))


def _clamp_to_text(match: Column) -> Column:
    """Flatten a match and clamp its block end to the document's word count."""
    return F.struct(
        match["block"]["start"].alias("start"),
        F.least(match["block"]["end"], "n_words").alias("end"),
        *(match[name].alias(name) for name in ("label", "containment")),
    )


def word_bigrams(text: str) -> list[tuple[str, str]]:
    """Return the word bigrams of a template, in order."""
    return list(pairwise(re.findall(WORD_PATTERN, text.encode().lower().decode())))


def _create_lookup_table(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a broadcast lookup table. Its rows come from the templates, which bounds its size."""
    names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"ARRAY<STRUCT<{schema}>>")
    return F.broadcast(spark.range(0, 1, 1, 1).select(F.inline(parsed)))


def _scan(docs: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return the positions of all vocabulary tokens, and a row at position 0 for every document.

    Tokens that appear in no template cannot contribute to an overlap, so the join can skip them.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("word")
    )
    bigrams = F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("next"))
    return (
        words.withColumn("n_words", F.size("word"))
        .select(
            "doc_id", "n_words", F.posexplode_outer(bigrams).alias("position", "pair")
        )
        .selectExpr("doc_id", "n_words", "coalesce(position, 0) AS position", "pair.*")
        .join(vocabulary_df, ["word", "next"], "left")
        .filter("token IS NOT NULL OR position = 0")
        .select("doc_id", "n_words", "position", "token")
    )


def _find_phrase_matches(
    hits: DataFrame, phrases: Sequence[tuple[str, list[int]]]
) -> DataFrame:
    """Return ``(doc_id, start, label)`` wherever all tokens of a phrase occur consecutively."""
    phrase_tokens = _create_lookup_table(
        hits.sparkSession,
        "phrase INT, label STRING, size INT, shift INT, token INT",
        [
            (phrase_id, label, len(tokens), offset, token)
            for phrase_id, (label, tokens) in enumerate(phrases)
            for offset, token in enumerate(tokens)
        ],
    )
    return (
        hits.join(phrase_tokens, "token")
        .groupBy(
            "doc_id",
            "phrase",
            "label",
            "size",
            F.expr("position - shift").alias("start"),
        )
        .count()
        .filter("count = size")
        .select("doc_id", "start", "label")
    )


def _find_matching_blocks(
    hits: DataFrame, templates: Sequence[tuple[str, list[int]]], containment: float
) -> DataFrame:
    """Return ``(doc_id, block, label, containment)`` for every matching block-template pair."""
    spark = hits.sparkSession
    # Safe to collect: at most one row per distinct template token.
    frequency = dict(hits.groupBy("token").count().collect())
    vocabulary = sorted({token for _, tokens in templates for token in tokens})
    rarest_first = sorted(vocabulary, key=lambda token: frequency.get(token, 0))
    token_ranks = {token: rank for rank, token in enumerate(rarest_first)}

    template_rows, prefix_rows = [], []
    for template_id, (label, tokens) in enumerate(templates):
        ranks = sorted({token_ranks[token] for token in tokens})
        required_overlap = max(1, math.ceil(round(containment * len(ranks), 9)))
        template_rows.append((template_id, label, ranks))
        prefix_rows += [
            (rank, template_id, required_overlap, len(ranks) - position - 1)
            for position, rank in enumerate(ranks[: len(ranks) - required_overlap + 1])
        ]
    min_overlap = min(required_overlap for _, _, required_overlap, _ in prefix_rows)
    stride = max(len(tokens) for _, tokens in templates)

    blocks = (
        hits.join(
            _create_lookup_table(
                spark, "token INT, rank INT", list(token_ranks.items())
            ),
            "token",
        )
        .select(
            "doc_id",
            F.explode(_block_ids_for_position(F.col("position"), stride)).alias(
                "block"
            ),
            "rank",
        )
        .groupBy("doc_id", "block")
        .agg(F.sort_array(F.collect_set("rank")).alias("ranks"))
        .filter(F.size("ranks") >= min_overlap)
    )
    prefix_index = _create_lookup_table(
        spark, "rank INT, template INT, needed INT, template_rest INT", prefix_rows
    )
    length_filter = F.size("ranks") >= F.col("needed")
    prefix_filter = F.col("block_rest") + 1 >= F.col("needed")
    # Positional filter: after the last shared prefix token, the overlap can grow by at most the
    # length of the shorter remainder.
    max_overlap = F.count("*") + F.least(F.min("block_rest"), F.min("template_rest"))
    candidates = (
        blocks.select("*", F.posexplode("ranks").alias("place", "rank"))
        .withColumn("block_rest", F.size("ranks") - F.col("place") - 1)
        .join(prefix_index, "rank")
        .filter(length_filter & prefix_filter)
        .groupBy("doc_id", "block", "ranks", "template", "needed")
        .agg(max_overlap.alias("reachable"))
        .filter("reachable >= needed")
    )
    templates_df = _create_lookup_table(
        spark, "template INT, label STRING, wanted ARRAY<INT>", template_rows
    )
    span_sql = (
        f"struct(block * {stride} AS start, (block + 2) * {stride} + 1 AS end) AS block"
    )
    return (
        candidates.join(templates_df, "template")
        .withColumn("overlap", F.size(F.array_intersect("ranks", "wanted")))
        .filter("overlap >= needed")
        .selectExpr(
            "doc_id", span_sql, "label", "overlap / size(wanted) AS containment"
        )
    )


def _block_ids_for_position(position: Column, stride: int) -> Column:
    last_block = F.floor(position / stride)
    return F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block)
