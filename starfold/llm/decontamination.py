"""Benchmark decontamination using winnowing, implemented with DataFrame functions only.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(SIGMOD 2003). The fingerprint of a word window is the minimum hash of its k-grams. Equal windows
have equal fingerprints, so there are no false negatives, and adjacent windows usually share one,
so a document has far fewer fingerprints than words. Fingerprints that match the benchmark are
expanded back into their windows, which are verified word for word and merged into spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    nvl,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starfold.errors import require_positive_int
from starfold.llm.columns import ascii_lower, index_range, let, row_key, sanitize_text
from starfold.llm.keys import KeySet, join_lookup
from starfold.plans.staging import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    gram_words: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    Matching covers the full text and ignores ASCII case. Adds ``n_words``, ``n_hit`` (the number of
    words covered by a matching window), ``hit_spans`` (maximal runs of those words, as zero-based,
    end-exclusive word offsets), the sorted ``item_ids`` that matched, and ``contaminated``.
    ``gram_words`` only affects performance: shorter k-grams produce fewer fingerprints but more
    false positives to rule out.

    Null and empty texts have no words, in either input. Each row is evaluated on its own text,
    regardless of its id. Duplicate item ids are listed once; an item with a null id still matches
    but is omitted from ``item_ids``.
    """
    overlaps = _find_overlaps(docs, items, window_words, gram_words, id_col, text_col)
    positions = flatten(
        transform("windows", lambda w: sequence(w["start"], w["end"] - 1))
    )
    spans = let(sort_array(array_distinct(positions)), _find_consecutive_runs).alias(
        "hit_spans"
    )
    n_words = regexp_count(sanitize_text(text_col), lit(WORD_PATTERN)).cast("long")
    marked = join_lookup(
        docs.withColumn("n_words", n_words),
        row_key(id_col, text_col),
        materialize(
            overlaps.select("key", spans, sort_array("item_ids").alias("item_ids"))
        ),
    )
    n_hit = aggregate(
        "hit_spans", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return (
        marked.withColumns(
            {name: nvl(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", size("hit_spans") > 0)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    gram_words: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    overlaps = _find_overlaps(docs, items, window_words, gram_words, id_col, text_col)
    return KeySet(overlaps.select("key")).drop(docs, row_key(id_col, text_col))


def winnow(word_hashes: Column, window_words: int, gram_words: int) -> Column:
    """Return a text's fingerprints, each with the ``first`` and ``last`` window of its run."""
    gram_words = min(gram_words, window_words)
    gram_hashes = _reduce_sliding_windows(word_hashes, gram_words, xxhash64)

    def run_length_encode(min_hashes: Column) -> Column:
        def build_runs(run_starts: Column) -> Column:
            return transform(
                run_starts,
                lambda start, i: struct(
                    min_hashes[start].alias("fingerprint"),
                    start.alias("first"),
                    (coalesce(get(run_starts, i + 1), size(min_hashes)) - 1).alias(
                        "last"
                    ),
                    lit(window_words).alias("length"),
                ),
            )

        def is_run_start(i: Column) -> Column:
            return ~min_hashes[i].eqNullSafe(get(min_hashes, i - 1))

        return let(F.filter(index_range(size(min_hashes)), is_run_start), build_runs)

    return let(
        _reduce_sliding_windows(gram_hashes, window_words - gram_words + 1, least),
        run_length_encode,
    )


def _find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window_words: int,
    gram_words: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each contaminated row's ``key`` with its matching ``windows`` and ``item_ids``."""
    require_positive_int("window_words", window_words)
    require_positive_int("gram_words", gram_words)
    benchmark = items.select("item_id", _words(sanitize_text("text")).alias("words"))
    benchmark = benchmark.withColumn("length", least(size("words"), lit(window_words)))
    benchmark = materialize(benchmark.filter(col("length") > 0))
    # Short items use their own length as the window size, so at most window_words rows are collected.
    lengths = [
        row.length for row in benchmark.select("length").distinct().collect()
    ] or [window_words]

    texts = docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    hits = materialize(
        _match_fingerprints(texts, benchmark, sorted(lengths), gram_words)
    )
    candidates = KeySet(hits.select("key")).keep(texts, col("key"))
    candidate_windows = join_lookup(candidates, col("key"), hits).select(
        "key", inline(_expand_hits(_words(col("text")), col("hits")))
    )
    full_range = struct(
        lit(0).alias("first"), (size("words") - col("length")).alias("last"), "length"
    )
    item_windows = benchmark.select(
        "item_id", inline(_expand_hits(col("words"), F.array(full_range)))
    )
    window_lookup = item_windows.select("wording", "item_id").distinct()
    return (
        join_lookup(candidate_windows, col("wording"), window_lookup, "inner")
        .groupBy("key")
        .agg(
            collect_set(struct("start", "end")).alias("windows"),
            collect_set("item_id").alias("item_ids"),
        )
    )


def _match_fingerprints(
    texts: DataFrame, benchmark: DataFrame, lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return each text's window ranges whose fingerprint also occurs in the benchmark."""

    def hash_words(words: Column) -> Column:
        return transform(words, lambda word: xxhash64(word))

    length_cases = (
        when(
            col("length") == length,
            winnow(hash_words(col("words")), length, gram_words),
        )
        for length in lengths
    )
    item_fingerprints = KeySet(
        benchmark.select(inline(coalesce(*length_cases))).select("fingerprint")
    )
    doc_fingerprints = let(
        hash_words(_words(col("text"))),
        lambda hashes: concat(
            *(winnow(hashes, length, gram_words) for length in lengths)
        ),
    )
    hits = item_fingerprints.keep(
        texts.select("key", inline(doc_fingerprints)), col("fingerprint")
    )
    return hits.groupBy("key").agg(
        collect_set(struct("first", "last", "length")).alias("hits")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def _reduce_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` array elements."""

    def reduce_windows(array: Column) -> Column:
        starts = index_range(size(array) - width + 1)
        return transform(
            starts, lambda start: combine(*(array[start + i] for i in range(width)))
        )

    return values if width == 1 else let(values, reduce_windows)


def _expand_hits(words: Column, hits: Column) -> Column:
    """Expand the ranges in ``hits`` into windows with ``start``, ``end`` and ``wording`` fields."""

    def expand_ranges(array: Column) -> Column:
        def build_window(start: Column, end: Column) -> Column:
            text = array_join(
                transform(sequence(start, end - 1), lambda i: array[i]), " "
            )
            return struct(start.alias("start"), end.alias("end"), text.alias("wording"))

        def expand_range(hit: Column) -> Column:
            starts = sequence(hit["first"], hit["last"])
            return transform(
                starts, lambda start: build_window(start, start + hit["length"])
            )

        return flatten(transform(hits, expand_range))

    return let(words, expand_ranges)


def _find_consecutive_runs(numbers: Column) -> Column:
    """Return the maximal runs of consecutive values in a sorted array of distinct integers."""
    starts = F.filter(numbers, lambda n, i: ~get(numbers, i - 1).eqNullSafe(n - 1))
    ends = F.filter(numbers, lambda n, i: ~get(numbers, i + 1).eqNullSafe(n + 1))
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
