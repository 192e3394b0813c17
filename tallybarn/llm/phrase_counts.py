"""Exact counts of all frequent phrases, computed from a single shuffle of suffixes.

Every word starts a suffix, truncated to the maximum phrase length. Suffixes are partitioned into buckets by their
first word, so a bucket holds every occurrence of its phrases and can prune the infrequent ones while sorting; see
:mod:`tallybarn.llm.suffix_sort`.

To limit skew, a hot partition key is extended with the next word, repeatedly if needed. Occurrences of the hot
phrases themselves then span several buckets, so they are never pruned and their partial counts are summed. Hot phrases
are detected by sampling. The sample affects only load balance, and words are always compared by their bytes.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.llm.batches import (
    to_bytes_array,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    split_text_batches,
)
from tallybarn.llm.parcels import send_in_parcels, unpack
from tallybarn.llm.suffix_sort import END, find_frequent_prefixes
from tallybarn.llm.words import combine_hashes, hash_words, flatten_non_empty

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
_COUNT_SCHEMA = "lang string, phrase binary, n_words int, count long"
_BYTES_PER_WORD = 6
# A phrase is hot when its count reaches this fraction of the average number of suffixes per bucket.
_HOT_PHRASE_SHARE = 1 / 8
# Expected number of sampled occurrences of a phrase right at the hot threshold.
_SAMPLED_OCCURRENCES = 256
# Maximum number of hot phrase hashes sent to tasks, at 8 bytes each.
_MAX_HOT_PHRASES = 1 << 22
_CHUNK_BYTES = 1 << 20
_ORDER_BITS, _DEPTH_BITS = 20, 8
# Each suffix ends with a sentinel word that cannot occur in normalised text: this byte, followed by an integer
# that packs the suffix's weight and hot prefix length.
_TERMINATOR = b"\n"
MAX_WORDS = (1 << _DEPTH_BITS) - 1


@dataclass(frozen=True)
class PhrasePartitioner:
    """The bucket count and the sorted hashes of hot phrases, which are too frequent to use as partition keys."""

    buckets: int
    crowded: np.ndarray

    @classmethod
    def sized_for(
        cls, texts: DataFrame, max_words: int, bucket_bytes: int
    ) -> PhrasePartitioner:
        """Build a partitioner that assigns each bucket the suffixes of about ``bucket_bytes`` of ``text``."""
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        num_buckets = max(
            math.ceil(total_bytes / bucket_bytes),
            4 * texts.sparkSession.sparkContext.defaultParallelism,
        )
        hot_threshold = max(
            _HOT_PHRASE_SHARE * total_bytes / _BYTES_PER_WORD / num_buckets, 2
        )
        fraction = min(_SAMPLED_OCCURRENCES / hot_threshold, 1.0)

        def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches, _CHUNK_BYTES):
                suffixes = _SuffixBatch(chunk, max_words)
                hashes, counts = np.unique(
                    suffixes.hashes[suffixes.words != END], return_counts=True
                )
                yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

        sample_counts = texts.sample(fraction, seed=0).mapInArrow(
            count_hashes, "hash long, count long"
        )
        hot_phrases = (
            sample_counts.groupBy("hash")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= hot_threshold * fraction)
        )
        hashes = (
            hot_phrases.orderBy(F.desc("count"))
            .limit(_MAX_HOT_PHRASES)
            .select("hash")
            .toArrow()["hash"]
        )
        return cls(num_buckets, np.sort(hashes.to_numpy().view(np.uint64)))

    def is_crowded(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that belong to hot phrases."""
        if not len(self.crowded):
            return np.zeros(len(hashes), bool)
        return (
            self.crowded.take(np.searchsorted(self.crowded, hashes), mode="clip")
            == hashes
        )


def count_phrases(
    texts: DataFrame, min_count: int, max_words: int, partitioner: PhrasePartitioner
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    ``texts`` must have non-null ``lang`` and ``text`` columns. The result has ``lang``, ``phrase``, ``n_words`` and
    ``count``. Each language with at least one word also gets a row for the empty phrase, with its total word count.
    """

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _CHUNK_BYTES):
            yield _SuffixBatch(chunk, max_words).routed(
                partitioner, salt=TaskContext.get().partitionId()
            )

    def unpack_and_count(parcels: pa.Table) -> pa.Table:
        return _count_bucket(
            pa.Table.from_batches(map(unpack, parcels.to_batches())), min_count
        )

    return (
        send_in_parcels(texts, partition_suffixes, partitioner.buckets)
        .groupBy("address")
        .applyInArrow(unpack_and_count, _COUNT_SCHEMA)
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "n_words")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("n_words") == 0))
    )


class _SuffixBatch:
    """The suffixes of a text batch, stored as matrices with one column per suffix.

    Row *d* of ``words`` holds the dictionary code of word *d*, and row *d* of ``hashes`` the hash of the phrase
    ending at that word.
    """

    def __init__(self, texts: pa.RecordBatch, max_words: int) -> None:
        valid_utf8 = (
            text.decode(errors="replace").encode()
            for text in to_bytes_array(texts["text"])
        )
        segments = pc.split_pattern(
            pa.array(
                [text.translate(_NORMALISATION_TABLE) for text in valid_utf8],
                pa.binary(),
            ),
            b"\n",
        )
        words, offsets = flatten_non_empty(pc.split_pattern(segments.flatten(), b" "))
        encoded_words = words.dictionary_encode()
        langs = texts["lang"].dictionary_encode()
        self.spellings = encoded_words.dictionary
        self.lang_names = langs.dictionary
        self.langs = np.repeat(
            langs.indices.to_numpy(), np.diff(offsets[segments.offsets.to_numpy()])
        )

        codes = encoded_words.indices.to_numpy()
        remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(codes)
        )
        self.words = np.stack(
            [
                np.where(remaining_words > d, np.roll(codes, -d), END)
                for d in range(max_words)
            ]
        )
        word_hashes = np.append(hash_words(self.spellings)[0], np.uint64(0))
        self.hashes = np.empty(self.words.shape, np.uint64)
        prefix_hashes = hash_words(self.lang_names)[0][self.langs]
        for depth, row in enumerate(self.words):
            prefix_hashes = self.hashes[depth] = combine_hashes(
                prefix_hashes, word_hashes[row]
            )

    def routed(self, partitioner: PhrasePartitioner, salt: int) -> pa.RecordBatch:
        """Return one row per bucket and language. Duplicate suffixes are collapsed, with their count as the weight.

        A suffix's *hot prefix* is its longest run of leading words that forms a hot phrase. If the whole suffix is
        hot, its partition key is salted with ``salt``.
        """
        partition_keys = self.hashes[0].copy()
        hot_prefix_lengths = np.zeros(len(self.langs), np.int16)
        hot_indices = np.arange(len(partition_keys))
        for depth in range(len(self.words)):
            partition_keys[hot_indices] = self.hashes[depth, hot_indices]
            hot_indices = hot_indices[
                (self.words[depth, hot_indices] == END)
                | partitioner.is_crowded(partition_keys[hot_indices])
            ]
            hot_prefix_lengths[hot_indices] += 1
        partition_keys[hot_indices] = combine_hashes(
            partition_keys[hot_indices], np.uint64(salt)
        )
        buckets = (partition_keys % np.uint64(partitioner.buckets)).astype(np.int64)

        group_ids = buckets * len(self.lang_names) + self.langs
        order = np.argsort(
            group_ids << _ORDER_BITS
            | self.hashes[-1].view(np.int64) & (1 << _ORDER_BITS) - 1
        )
        run_starts = find_run_starts(group_ids[order], *self.words.take(order, axis=1))
        weights = np.diff(run_starts, append=len(order))
        distinct_indices = order[run_starts]
        group_offsets = np.append(
            find_run_starts(group_ids[distinct_indices]), len(distinct_indices)
        )
        first_indices = distinct_indices[group_offsets[:-1]]
        return pa.record_batch(
            {
                "bucket": buckets[first_indices].astype(np.int32),
                "label": self.lang_names.take(self.langs[first_indices]),
                "words": self._spelled(
                    distinct_indices,
                    weights << _DEPTH_BITS | hot_prefix_lengths[distinct_indices],
                    group_offsets,
                ),
            }
        )

    def _spelled(
        self,
        suffix_indices: np.ndarray,
        metadata: np.ndarray,
        group_offsets: np.ndarray,
    ) -> pa.Array:
        """Serialise each group of suffixes as one string, which is much cheaper to shuffle than lists."""
        metadata = pa.array(metadata).dictionary_encode()
        terminators = pa.array(
            [
                b"%s%d" % (_TERMINATOR, value)
                for value in metadata.dictionary.to_pylist()
            ],
            pa.binary(),
        )
        codes = np.column_stack(
            [
                *self.words.take(suffix_indices, axis=1),
                metadata.indices.to_numpy() + len(self.spellings),
            ]
        )
        codes = codes[codes != END]
        suffix_offsets = np.append(0, np.flatnonzero(codes >= len(self.spellings)) + 1)
        return _join_words(
            pa.concat_arrays([self.spellings, terminators]).take(codes),
            suffix_offsets[group_offsets],
        )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(offsets, words), b" ")


def _count_bucket(bucket: pa.Table, min_count: int) -> pa.Table:
    """Count the bucket's frequent and hot phrases, plus the empty phrase for each language."""
    bucket = bucket.sort_by("label")
    langs = bucket["label"].combine_chunks().dictionary_encode()
    word_lists = pc.split_pattern(
        bucket["words"].cast(pa.binary()).combine_chunks(), b" "
    )
    encoded_words = word_lists.flatten().dictionary_encode()
    is_terminator = pc.starts_with(encoded_words.dictionary, _TERMINATOR)
    metadata = pc.binary_slice(
        pc.if_else(is_terminator, encoded_words.dictionary, _TERMINATOR + b"0"),
        len(_TERMINATOR),
        32,
    )

    codes = encoded_words.indices.to_numpy().copy()
    suffix_ends = np.flatnonzero(is_terminator.to_numpy(zero_copy_only=False)[codes])
    weights, hot_prefix_lengths = np.divmod(
        metadata.cast(pa.int64()).to_numpy()[codes[suffix_ends]], 1 << _DEPTH_BITS
    )
    codes[suffix_ends] = END
    suffix_starts = np.append(0, suffix_ends[:-1] + 1)
    suffix_lengths = np.diff(suffix_ends, prepend=-1)
    in_hot_prefix = np.zeros(len(codes), bool)
    for depth in range(hot_prefix_lengths.max()):
        in_hot_prefix[
            suffix_starts[np.minimum(hot_prefix_lengths, suffix_lengths) > depth]
            + depth
        ] = True

    lang_starts = np.searchsorted(
        suffix_starts,
        word_lists.offsets.to_numpy()[find_run_starts(langs.indices.to_numpy())],
    )
    lang_sizes = np.diff(lang_starts, append=len(suffix_ends))
    word_weights = np.repeat(weights.astype(np.int32), suffix_lengths)
    starts, lengths, counts = find_frequent_prefixes(
        codes, word_weights, in_hot_prefix, suffix_starts, lang_sizes, min_count
    )
    starts = np.append(starts, suffix_starts[lang_starts])
    lengths = np.append(lengths, np.zeros_like(lang_starts))
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.table(
        {
            "lang": langs.dictionary.take(
                np.searchsorted(suffix_starts[lang_starts], starts, "right") - 1
            ),
            "phrase": _join_words(
                encoded_words.dictionary.take(codes[positions]), offsets
            ),
            "n_words": lengths.astype(np.int32),
            "count": np.append(counts, np.add.reduceat(weights, lang_starts)),
        }
    )
