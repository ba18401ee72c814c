"""Word and n-gram frequencies, and statistics derived from frequency tables.

All counts use map-side partial aggregation, so even a word that makes up a third of the corpus
costs only one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkprint.functions import arabic, style, tokens
from inkprint.functions.numbers import ratio_or_zero
from inkprint.operators.cleaning import Stemmer
from inkprint.operators.relational import (
    explode_computed,
    split_hot_groups,
    top_k,
    union_all,
)
from inkprint.session import checkpoint_reliably

NGRAM_SIZES = (1, 2, 3)

SCREENING_BUCKETS = 1 << 15
SMALL_GROUP_TEXTS = 5_000

# Word ids are smallints. Together, these limits cap the id table at a few megabytes for any corpus.
MAX_WORD_IDS = (1 << 15) - 1
MAX_ID_WORD_BYTES = 64


def word_counts(df: DataFrame, words: Column, by: Sequence[str] = ()) -> DataFrame:
    """Count the elements of the array ``words`` per group, as ``word`` and ``count``."""
    return explode_computed(df, by, words, "word").groupBy(*by, "word").count()


def sum_word_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up word counts to coarser groups."""
    return counts.groupBy(*by, "word").agg(F.sum("count").alias("count"))


def count_surface_forms(texts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the space-separated surface forms in raw texts, as ``form`` and ``count``.

    No tokenizer joins words across a space, so tokenization can run on these forms instead of
    on the texts: once per distinct form rather than once per occurrence.
    """
    return word_counts(texts, F.split("text", " "), by).withColumnRenamed(
        "word", "form"
    )


def count_words_from_forms(
    forms: DataFrame, words: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count words in ``count_surface_forms`` output; ``words`` tokenizes ``form`` into an array."""
    return sum_word_counts(explode_computed(forms, [*by, "count"], words, "word"), by)


def clean_word_counts(
    texts: DataFrame, stemmer: Stemmer, by: Sequence[str] = ()
) -> DataFrame:
    """Count the cleaned words of raw texts per group, as ``word`` and ``count``."""
    return sum_word_counts(
        stemmer.occurrences(count_surface_forms(texts, by), [*by, "count"], "form"), by
    )


def explode_ngrams(
    df: DataFrame,
    words: Column,
    sizes: Sequence[int] = NGRAM_SIZES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with columns ``n`` and ``ngram``."""
    stack_args = []
    for n in sizes:
        word_cols = [F.col(f"w{i}") for i in range(n)]
        stack_args += [
            F.lit(n),
            F.when(word_cols[-1].isNotNull(), F.concat_ws(" ", *word_cols)),
        ]
    return (
        _explode_sliding_windows(df, words, max(sizes), keep)
        .select(*keep, F.stack(F.lit(len(sizes)), *stack_args).alias("n", "ngram"))
        .filter(F.col("ngram").isNotNull())
    )


def count_ngrams(
    df: DataFrame,
    words: Column,
    sizes: Sequence[int] = NGRAM_SIZES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count n-grams of each size per group, as ``n``, ``ngram`` and ``count``.

    Most bigrams and trigrams occur only once per task, so partial aggregation saves little.
    They are dictionary-encoded for the shuffle, with ids assigned to frequent words from the
    unigram counts. Each size uses a separate scan so that a task holds only one aggregation
    table; ``df`` should be cheap to rescan.
    """
    unigrams = checkpoint_reliably(
        explode_ngrams(df, words, [1], by).groupBy(*by, "n", "ngram").count()
    )
    counts = unigrams.select(F.col("ngram").alias("word"), "count")
    word_ids = checkpoint_reliably(
        _assign_frequent_word_ids(sum_word_counts(counts) if by else counts)
    )
    return union_all(
        (
            unigrams
            if n == 1
            else _count_ngrams_by_ids(
                _explode_sliding_windows(df, words, n, by), n, by, word_ids
            )
        )
        for n in sizes
    )


def _explode_sliding_windows(
    df: DataFrame, words: Column, width: int, keep: Sequence[str]
) -> DataFrame:
    """Return the sliding window starting at each element of ``words``, as ``w0``, ``w1``, etc."""
    arrays = df.select(*keep, words.alias("_words"))
    return arrays.select(*keep, F.inline(tokens.word_windows(F.col("_words"), width)))


def _assign_frequent_word_ids(counts: DataFrame) -> DataFrame:
    """Build a bounded id table of frequent words, with unique ``_hash``, ``_word`` and ``_id``.

    Words containing a space get no id; otherwise different ids could decode to the same n-gram.
    """
    word = F.col("word")
    order = [F.desc("count"), "word"]
    return (
        counts.filter((F.octet_length(word) <= MAX_ID_WORD_BYTES) & ~word.contains(" "))
        .orderBy(*order)
        .limit(MAX_WORD_IDS)
        .select(
            F.hash(word).alias("_hash"),
            word.alias("_word"),
            F.row_number().over(Window.orderBy(*order)).cast("smallint").alias("_id"),
        )
        .dropDuplicates(["_hash"])
    )


def _count_ngrams_by_ids(
    windows: DataFrame, n: int, by: Sequence[str], word_ids: DataFrame
) -> DataFrame:
    """Count complete n-grams, grouping by word ids if every word has one and by text otherwise."""
    word_cols = [f"w{i}" for i in range(n)]
    id_cols = [f"_id{i}" for i in range(n)]
    lookup = F.broadcast(word_ids)
    text = F.concat_ws(" ", *word_cols)

    ngrams = windows.filter(F.col(word_cols[-1]).isNotNull())
    for word_col, id_col in zip(word_cols, id_cols, strict=True):
        # Spark's broadcast hash table is much smaller with an integer join key than a string.
        joined = ngrams.join(lookup, F.hash(word_col) == F.col("_hash"), "left")
        matched_id = F.when(F.col(word_col) == F.col("_word"), F.col("_id"))
        ngrams = joined.select(*ngrams.columns, matched_id.alias(id_col))

    # An id takes two bytes in an array, but eight as a separate column.
    has_missing_id = reduce(or_, map(F.isnull, id_cols))
    keys = {
        "_ids": F.when(~has_missing_id, F.array(*id_cols)),
        "_text": F.when(has_missing_id, text),
    }
    counts = ngrams.withColumns(keys).groupBy(*by, *keys).count()

    for i, word_col in enumerate(word_cols):
        joined = counts.join(lookup, F.col("_ids")[i] == F.col("_id"), "left")
        counts = joined.select(*counts.columns, F.col("_word").alias(word_col))
    return counts.select(
        *by, F.lit(n).alias("n"), F.ifnull("_text", text).alias("ngram"), "count"
    )


def get_most_frequent(
    counts: DataFrame, by: Sequence[str], k: int, item_col: str = "word"
) -> DataFrame:
    """Return the ``k`` most frequent items per group, ranked in ``<item_col>_rank``.

    Ties are broken in code point order.
    """
    rank_col = f"{item_col}_rank"
    return top_k(counts, by, [F.desc("count"), item_col], k, rank_col).select(
        *by, rank_col, item_col, "count"
    )


def get_top_words_skew_aware(
    texts: DataFrame,
    stemmer: Stemmer,
    group: str,
    k: int,
    skew_threshold: int = SMALL_GROUP_TEXTS,
) -> DataFrame:
    """Return the top ``k`` cleaned words per group for a skewed, high-cardinality group key.

    A task sees few texts from any one small group, so partial word counts would be larger than
    the texts. Groups within ``skew_threshold`` are therefore repartitioned by key, then counted
    and ranked with no further shuffle. Large groups stay distributed and use partial aggregation.
    """
    large_groups, small_groups = split_hot_groups(
        texts.select(group, "text"), group, skew_threshold
    )
    colocated = stemmer.occurrences(small_groups.repartition(group), [group])
    small_top_k = get_most_frequent(
        colocated.groupBy(group, "word").count(), [group], k
    )
    large_top_k = get_most_frequent(
        clean_word_counts(large_groups, stemmer, [group]), [group], k
    )
    return small_top_k.unionByName(large_top_k)


def get_most_frequent_pruned(
    occurrences: DataFrame,
    by: Sequence[str],
    k: int,
    item_col: str,
    n_buckets: int = SCREENING_BUCKETS,
    buckets_per_rank: int = 16,
) -> DataFrame:
    """Return the exact ``get_most_frequent`` result without shuffling a corpus-sized long tail.

    The first pass counts occurrences by hash bucket (Park, Chen and Yu, 1995), and the second
    counts the items in the largest buckets. A bucket's count is an upper bound on its items'
    counts, so the result is final unless another bucket reaches the count at rank ``k``; then the
    items in all such buckets are counted. ``occurrences`` should be cheap to rescan.
    """
    bucketed = occurrences.withColumn(
        "_bucket", F.pmod(F.xxhash64(*by, item_col), F.lit(n_buckets))
    )
    bucket_counts = bucketed.groupBy(*by, "_bucket").count()

    def get_top_items(buckets: DataFrame) -> DataFrame:
        bucket_ids = F.broadcast(
            buckets.select("_bucket").distinct()
        )  # At most n_buckets rows.
        candidates = bucketed.join(bucket_ids, "_bucket", "left_semi")
        return get_most_frequent(
            candidates.groupBy(*by, item_col).count(), by, k, item_col
        )

    n_top_buckets = k * buckets_per_rank
    top_buckets = checkpoint_reliably(
        top_k(bucket_counts, by, [F.desc("count"), "_bucket"], n_top_buckets, "_place")
    )
    top_items = checkpoint_reliably(get_top_items(top_buckets))

    def prune_buckets(buckets: DataFrame) -> DataFrame:
        # A struct join key is null-safe: null fields compare equal.
        join_key = F.struct(F.lit(0), *by).alias("_group")
        thresholds = top_items.filter(F.col(f"{item_col}_rank") == k).select(
            join_key, F.col("count").alias("_bar")
        )
        with_thresholds = buckets.select(join_key, "_bucket", "count").join(
            thresholds, "_group", "left"
        )
        return with_thresholds.filter(F.col("count") >= F.ifnull("_bar", F.lit(0)))

    is_final = prune_buckets(
        top_buckets.filter(F.col("_place") == n_top_buckets)
    ).isEmpty()
    return top_items if is_final else get_top_items(prune_buckets(bucket_counts))


def compute_rank_frequency(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return each group's top ``k`` words with log10 rank and count, for a Zipf plot."""
    return get_most_frequent(counts, by, k).withColumns(
        {"log_rank": F.log10("word_rank"), "log_count": F.log10("count")}
    )


def compute_wordcloud_weights(
    counts: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Return each group's top ``k`` words, with ``weight`` relative to its highest count."""
    weight = F.col("count") / F.max("count").over(Window.partitionBy(*by))
    return get_most_frequent(counts, by, k).select(
        *by, "word", "count", weight.alias("weight")
    )


def aggregate_top_words(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return one row per group with the arrays ``top_words`` and ``top_counts``, in rank order."""
    ranked = F.sort_array(F.collect_list(F.struct("word_rank", "word", "count")))
    aggregated = get_most_frequent(counts, by, k).groupBy(*by).agg(ranked.alias("top"))
    return aggregated.select(
        *by,
        F.col("top.word").alias("top_words"),
        F.col("top.count").alias("top_counts"),
    )


def summarize_vocabulary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute token, type and hapax counts, hapax ratio and entropy in one pass over ``counts``."""
    count = F.col("count")
    totals = counts.groupBy(*by).agg(
        F.ifnull(F.sum(count), F.lit(0)).alias("n_tokens"),
        F.count("*").alias("n_types"),
        F.count_if(count == 1).alias("n_hapax"),
        F.sum(count * F.log2(count)).alias("_count_log_counts"),
    )
    return totals.withColumns(
        {
            "hapax_ratio": ratio_or_zero(F.col("n_hapax"), F.col("n_tokens")),
            "entropy_bits": style.entropy_bits(
                F.col("n_tokens"), F.col("_count_log_counts")
            ),
        }
    ).drop("_count_log_counts")


def build_stem_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each normalized Arabic word with its light stem, count and the stem's ``n_forms``.

    A stem has at most one form per pair of affixes, which bounds the window partition size.
    """
    arabic_words = arabic.extract_script_runs(arabic.fold_spelling(F.col("form")))
    return (
        count_words_from_forms(count_surface_forms(texts), arabic_words)
        .withColumn("stem", arabic.strip_prefix(F.col("word")))
        .withColumn("stem", arabic.strip_suffix(F.col("stem")))
        .select(
            "word",
            "stem",
            F.col("count").alias("occurrences"),
            F.count("*").over(Window.partitionBy("stem")).alias("n_forms"),
        )
    )
