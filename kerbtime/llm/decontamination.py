"""Benchmark decontamination: detect benchmark test items in training documents.

Items are indexed for BM25, with long items split into several index *entries*. Every passage of
every document is a query, and block-max WAND retrieves each entry that scores above a threshold.
Scores are normalised by the entry's self-score, so one threshold applies to all entries. Candidates
are then verified by their n-gram overlap with the document. A long quotation may account for little
of an entry's score, so items are also retrieved by n-gram hash. A question long enough to count as
a leak by itself is also indexed separately, so that its answer cannot dominate the score.

The index is broadcast to avoid shuffling the documents. A benchmark too large to broadcast is split
into shards by word count, with one scan per shard; term statistics cover the whole benchmark.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_substr,
    size,
    substr,
    when,
    xxhash64,
)

from kerbtime.llm.corpus import (
    document_key,
    select_id_and_text,
    materialise,
    unique_column_name,
    sanitise_text,
)
from kerbtime.llm.hashing import hash_pairs
from kerbtime.llm.wand import BlockMaxIndex
from kerbtime.llm.words import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    sum_by_group,
    list_lengths,
    map_texts,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
    reduce_sliding_windows,
    split_text_batches,
)
from kerbtime.sources.literals import create_local_df

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_LEAKS_SCHEMA = (
    "doc_id bigint, digest bigint, item_id bigint, score double, overlap double, "
    "question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakOptions:
    """Leak detection thresholds and index size limits.

    min_score: fraction of an entry's BM25 self-score that a passage needs to retrieve it.
    sequence_words: n-gram size. An item's word matches if it is in an n-gram the document contains.
    min_overlap: an item has leaked if this fraction of its words, and at least `min_words`, match.
    min_question_overlap, min_question_words: alternative thresholds for the question alone.
    min_run_words: this many consecutive matching words also count as a leak, regardless of score.
    entry_words: maximum words per entry. Passages are twice as long and overlap by half.
    shard_words: approximate maximum number of item words per broadcast index shard.
    """

    min_score: float = 0.35
    sequence_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    min_question_overlap: float = 0.8
    min_question_words: int = 13
    min_run_words: int = 13
    entry_words: int = 64
    shard_words: int = 1_000_000


def to_question_answer_pairs(benchmark: DataFrame) -> DataFrame:
    """Split (`item_id`, `text`) items into (`item_id`, `question`, `answer`).

    The answer is the text after the last question mark, falling back to the last sentence. A
    single-sentence text is treated as a question with an empty answer.
    """
    text = sanitise_text("text")
    prefixes = (
        regexp_substr(text, lit(rf"(?s)^.*{end}(?=\s++\S)")) for end in (r"\?", "[.!]")
    )
    question = coalesce(*prefixes, text)
    answer = substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Find items (`item_id`, `question`, `answer`) that appear in documents (`doc_id`, `text`).

    Returns one row per matching pair, with the ids, the best passage's `score`, and the fractions
    `overlap`, `question_overlap` and `answer_overlap`. The last two are null if that part has no
    words. Case, punctuation and spacing are ignored. Null text is treated as empty, and items
    shorter than `min_words` cannot be detected. Null ids pass through. Items are deduplicated, but
    documents are not. Other columns are ignored, and the result is empty if either input is empty.
    """
    return _compute_leaks(docs, items, options).drop("digest")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns.

    A clean document is kept even if it has the same id (including null) as a contaminated one.
    """
    join_key = unique_column_name(docs, "key")
    leak_keys = _compute_leaks(docs, items, options).select(
        document_key(col("digest")).alias(join_key)
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    return keyed_docs.join(materialise(leak_keys.distinct()), join_key, "anti").drop(
        join_key
    )


def _compute_leaks(
    docs: DataFrame, items: DataFrame, options: LeakOptions
) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    item_words = size("terms")
    question_words = col("question_words")
    needs_own_entries = question_words.between(
        options.min_question_words, item_words - 1
    )
    question_entries = when(
        needs_own_entries, ceil(question_words / options.entry_words)
    )
    items = materialise(
        items.select(
            col("item_id").cast("bigint"),
            _tokenise_column("question"),
            _tokenise_column("answer"),
        )
        .distinct()
        .selectExpr(
            "item_id", "question || answer AS terms", "size(question) AS question_words"
        )
        .where(item_words >= max(options.min_words, 1))
        .withColumn("entries", ceil(item_words / options.entry_words))
        .withColumn("question_entries", question_entries.otherwise(0))
        .withColumn("item_no", monotonically_increasing_id())
    )
    total_words, total_entries = items.agg(F.sum(item_words), F.sum("entries")).first()
    leak_dfs = [create_local_df(docs.sparkSession, [], _LEAKS_SCHEMA)]
    if total_words:
        postings = materialise(_postings(items, total_words, total_entries))
        num_shards = math.ceil(total_words / options.shard_words)
        for shard in range(num_shards):
            in_shard = pmod(xxhash64("item_no"), lit(num_shards)) == shard
            shard_items, shard_postings = (
                df.where(in_shard).toArrow() for df in (items, postings)
            )
            if shard_items.num_rows:
                leak_dfs.append(
                    _scan(texts, _Shard(shard_items, shard_postings, options))
                )
    return reduce(DataFrame.union, leak_dfs)


def _postings(items: DataFrame, total_words: int, total_entries: int) -> DataFrame:
    """Compute the BM25 `weight` of each `term` in each entry, keyed by (`item_no`, `part`).

    Question-only entries are numbered after the full item's entries. They are excluded from the
    term statistics to avoid counting question words twice.
    """
    item_counts = _term_counts(items.withColumn("first_part", lit(0)))
    questions = items.where(col("question_entries") > 0).selectExpr(
        "item_no",
        "slice(terms, 1, question_words) AS terms",
        "entries AS first_part",
        "question_entries AS entries",
    )
    counts = item_counts.union(_term_counts(questions))
    doc_freqs = item_counts.groupBy("term").agg(count("*").alias("holders"))
    idf = log1p((total_entries - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") * (total_entries / total_words))
    weight = idf * col("count") * (K1 + 1) / (col("count") + length_norm)
    return counts.join(doc_freqs, "term").select(
        "item_no", "part", "term", weight.alias("weight")
    )


def _term_counts(texts: DataFrame) -> DataFrame:
    """Split `terms` evenly into `entries` parts and count each `term` per part."""
    length = (size("terms") / col("entries")).alias("length")
    return (
        texts.select(
            "item_no", "first_part", length, posexplode("terms").alias("place", "term")
        )
        .groupBy(
            "item_no",
            "length",
            expr("first_part + floor(place / length) AS part"),
            "term",
        )
        .count()
    )


def _scan(texts: DataFrame, shard: "_Shard") -> DataFrame:
    shard_bc = texts.sparkSession.sparkContext.broadcast(shard)
    leaks = texts.mapInArrow(
        lambda batches: map(shard_bc.value.leaks, split_text_batches(batches)),
        _LEAKS_SCHEMA,
    )
    try:
        return materialise(leaks)
    finally:
        shard_bc.destroy()


class _TokenisedTexts:
    """Texts tokenised into alphanumeric terms, with NFKD normalisation and case folding."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts)
        lowered = pc.utf8_lower(
            pc.utf8_upper(pc.utf8_normalize(words.distinct, "NFKD"))
        )
        folded = pc.replace_substring(lowered, "ß", "ss")
        terms = TokenizedTexts(
            pc.replace_substring_regex(folded, r"[^\pL\pN\pM]+", " ")
        )
        terms_per_word = terms.counts[words.codes]
        self.distinct = terms.distinct
        self.codes = terms.codes[
            concat_ranges(terms.bounds[words.codes], terms_per_word)
        ]
        self.counts = sum_by_group(terms_per_word, words.bounds)


def _tokenise_column(name: str) -> Column:
    def tokenise(texts: pa.Array) -> pa.Array:
        terms = _TokenisedTexts(texts)
        return to_list_array(terms.distinct.take(terms.codes), terms.counts)

    return map_texts(tokenise, name, "array<string>").alias(name)


class _Shard:
    """A shard of benchmark items, indexed for retrieval and stored as term ids for verification."""

    def __init__(self, items: pa.Table, postings: pa.Table, options: LeakOptions):
        self._options = options
        self._item_ids = items["item_id"].combine_chunks()
        self._question_words = items["question_words"].to_numpy()
        terms = postings["term"].combine_chunks().dictionary_encode()
        self._vocabulary = terms.dictionary
        term_lists = items["terms"].combine_chunks()
        self._item_terms = self._numbers(term_lists.flatten())
        self._item_bounds = counts_to_offsets(list_lengths(term_lists))
        item_rows, hashes = _runs(
            self._item_terms, list_lengths(term_lists), options.min_run_words
        )
        self._item_of_run, self._runs = item_rows, hashes

        entry_counts = (
            items["entries"].to_numpy() + items["question_entries"].to_numpy()
        )
        posting_items = pd.Index(items["item_no"].to_numpy()).get_indexer(
            postings["item_no"].to_numpy()
        )
        entries = (
            counts_to_offsets(entry_counts)[posting_items] + postings["part"].to_numpy()
        )
        weights = postings["weight"].to_numpy()
        self_scores = np.bincount(entries, weights)
        # Entries with similar self-scores have similar impacts, so sorting keeps block maxima low.
        order = np.argsort(self_scores)
        self._item_of_entry = counts_to_group_ids(entry_counts)[order]
        self._entries = np.argsort(order)
        self._entry_bounds = counts_to_offsets(entry_counts)
        self._index = BlockMaxIndex(
            terms.indices.to_numpy(),
            self._entries[entries],
            weights / self_scores[entries],
        )

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the verified leaks in a batch of documents."""
        tokens = _TokenisedTexts(batch["text"])
        terms = self._numbers(tokens.distinct)[tokens.codes]
        offsets = counts_to_offsets(tokens.counts)
        leaks = []
        for row, scores in self._retrieve(terms, tokens.counts).items():
            document = _Document(
                terms[offsets[row] : offsets[row + 1]], self._options.sequence_words
            )
            for item, score in scores.items():
                if overlaps := self._verify(document, item):
                    leaks.append((row, item, score, *overlaps))
        rows, items, *metrics = np.array(leaks).reshape(-1, 6).T
        rows, items = rows.astype(int), items.astype(int)
        columns = [batch["doc_id"].take(rows), batch["digest"].take(rows)]
        columns.append(self._item_ids.take(items))
        columns += [pa.array(metric.round(9), from_pandas=True) for metric in metrics]
        return pa.record_batch(
            columns, [column.split()[0] for column in _LEAKS_SCHEMA.split(",")]
        )

    def _numbers(self, terms: pa.Array) -> np.ndarray:
        """Map terms to vocabulary ids, using -1 for out-of-vocabulary terms."""
        return pc.index_in(terms, self._vocabulary).fill_null(-1).to_numpy()

    def _retrieve(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Retrieve each document's candidate items by BM25 or n-gram hash, with best scores."""
        stride = self._options.entry_words
        num_passages = np.maximum(-(-counts // stride) - 1, 1)
        known_idx = np.flatnonzero(terms >= 0)
        rows = counts_to_group_ids(counts)[known_idx]
        stride_idx = (known_idx - counts_to_offsets(counts)[rows]) // stride
        passage_idx = np.stack(
            [
                np.maximum(stride_idx - 1, 0),
                np.minimum(stride_idx, num_passages[rows] - 1),
            ]
        )
        pairs = np.sort(
            (counts_to_offsets(num_passages)[rows] + passage_idx) << 32
            | terms[known_idx],
            axis=None,
        )
        pairs = pairs[find_run_starts(pairs)]

        query_ids, entries, scores = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._options.min_score
        )
        best_scores: dict[int, dict[int, float]] = {}
        hits = zip(
            counts_to_group_ids(num_passages)[query_ids].tolist(),
            self._item_of_entry[entries].tolist(),
        )
        for score, (row, item) in sorted(zip(scores.tolist(), hits)):
            best_scores.setdefault(row, {})[item] = score

        starts = np.searchsorted(pairs, counts_to_offsets(num_passages) << 32)
        for row, item in self._quoted(terms, counts):
            if item not in best_scores.setdefault(row, {}):
                best_scores[row][item] = self._best_score(
                    pairs[starts[row] : starts[row + 1]], item
                )
        return best_scores

    def _quoted(self, terms: np.ndarray, counts: np.ndarray) -> set[tuple[int, int]]:
        """Return the (document, item) pairs that share an n-gram hash."""
        rows, hashes = _runs(terms, counts, self._options.min_run_words)
        starts = np.searchsorted(self._runs, hashes)
        match_counts = np.searchsorted(self._runs, hashes, "right") - starts
        items = self._item_of_run[concat_ranges(starts, match_counts)]
        return set(zip(np.repeat(rows, match_counts).tolist(), items.tolist()))

    def _best_score(self, pairs: np.ndarray, item: int) -> float:
        """Return an item's best unthresholded score over one document's (passage, term) pairs."""
        passage_starts = find_run_starts(pairs >> 32)
        terms = pairs & 0xFFFFFFFF
        entries = self._entries[self._entry_bounds[item] : self._entry_bounds[item + 1]]
        entry_impacts = (self._index.impacts(terms, entry) for entry in entries)
        return max(
            np.add.reduceat(impacts, passage_starts).max() for impacts in entry_impacts
        )

    def _verify(
        self, document: "_Document", item: int
    ) -> tuple[float, float, float] | None:
        """Return the item, question and answer overlaps, or None if the item has not leaked."""
        options = self._options
        terms = self._item_terms[self._item_bounds[item] : self._item_bounds[item + 1]]
        matched = document.shares(terms)
        question, answer = np.split(matched, [self._question_words[item]])
        meets_overlap = matched.sum() >= max(
            options.min_overlap * len(matched), options.min_words
        )
        question_threshold = max(
            options.min_question_overlap * len(question), options.min_question_words
        )
        if not meets_overlap and question.sum() < question_threshold:
            run_length = options.min_run_words
            if matched.sum() < run_length or not document.quotes(terms, run_length):
                return None
        return tuple(
            part.mean() if len(part) else math.nan
            for part in (matched, question, answer)
        )


class _Document:
    """The n-grams of one document, stored as tuples of term ids."""

    def __init__(self, terms: np.ndarray, ngram_size: int):
        self._width = ngram_size
        self._sequences = cache(lambda width: set(_sequences(terms, width)))

    def shares(self, item_terms: np.ndarray) -> np.ndarray:
        """Return a mask of the item's words covered by an n-gram that the document contains."""
        width = min(self._width, len(item_terms))
        doc_ngrams = self._sequences(width)
        matches = [ngram in doc_ngrams for ngram in _sequences(item_terms, width)]
        return np.convolve(matches, np.ones(width)) > 0

    def quotes(self, item_terms: np.ndarray, width: int) -> bool:
        """Return whether the document contains `width` consecutive words of an item."""
        return not self._sequences(width).isdisjoint(_sequences(item_terms, width))


def _runs(
    terms: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's distinct in-vocabulary n-grams; return rows and hashes, sorted by hash."""
    rows = counts_to_group_ids(counts)
    starts = np.flatnonzero(reduce_sliding_windows(terms >= 0, width, np.logical_and))
    starts = starts[rows[starts] == rows[starts + width - 1]]
    rows = rows[starts]
    hashes = reduce_sliding_windows(terms.astype(np.uint64), width, hash_pairs)[starts]
    order = np.argsort(hashes, kind="stable")
    order = order[find_run_starts(hashes[order], rows[order])]
    return rows[order], hashes[order]


def _sequences(terms: np.ndarray, width: int) -> Iterator[tuple[int, ...]]:
    term_ids = terms.tolist()
    return zip(*(term_ids[start:] for start in range(width)))
