"""Find and remove exact and near-duplicate passages across documents.

Every short word n-gram is a seed. Each occurrence of a seed is matched only to its first occurrence, so the match count
stays linear rather than quadratic when millions of documents share a passage. Matches between two documents are
chained, and the chains are aligned on excerpts. If a passage's seeds first occur in different documents, a chain may
not form, so the remaining shared spans are compared again using every n-gram of the minimum passage length as a seed.
Shared words still not covered by a passage are then aligned against the later documents that contain their seeds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    substring,
)

from tremorline.llm.arrays import to_list_array, find_run_starts, spread
from tremorline.llm.chaining import (
    MAX_GAP_EDITS,
    MAX_GAP_WORDS,
    align_chain,
    find_collinear_chains,
    run_ends,
)
from tremorline.llm.later_sources import (
    align_open_anchors,
    extract_anchor_seeds,
    anchors,
)
from tremorline.llm.seeds import SeedMatches, map_matches
from tremorline.llm.steps import (
    select_texts_with_id,
    join_by_id,
    map_batches,
    save_narrow,
    checkpoint_step,
)
from tremorline.llm.words import WordSpans, iter_text_blocks, window_hashes
from tremorline.storage.workspace import release

PASSAGE_FIELDS = ("start", "end", "source_id", "source_start", "source_end", "edits")

_PASSAGES_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int, source_end int, edits int"
_SEEDS_SCHEMA = (
    "doc_id long, seed array<long>, place array<int>, is_first array<boolean>"
)
_CANDIDATES_SCHEMA = (
    "doc_id long, chains array<struct<source_id: long, doc_places: array<int>, source_places: array<int>>>, "
    "stretches array<struct<start: int, end: int>>, anchors array<struct<place: int, earlier: binary>>"
)


@dataclass(frozen=True)
class PassageConfig:
    """Matching thresholds: a passage has at least ``min_words`` words and at most ``max_edit_share`` edits per word.

    Every n-gram of ``seed_words`` words is a seed.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    seed_words: int = 5

    def __post_init__(self):
        if not 2 <= self.seed_words <= self.min_words:
            raise ValueError(
                "a seed of two words or more must fit into the shortest passage"
            )

    @property
    def least_spread(self) -> int:
        """Minimum distance between the starts of a chain's first and last seed. Filters out common phrases."""
        return self.min_words // 3 - self.seed_words

    @property
    def least_anchor_spread(self) -> int:
        """Like ``least_spread``, for a source that is not the first to contain the seeds. Filters out common lines."""
        return round(self.min_words * (1 - self.max_edit_share)) - self.seed_words

    @property
    def reach(self) -> int:
        """Number of seeds, starting at an anchor, to look up in the other documents that contain its seed."""
        return self.min_words + MAX_GAP_EDITS


def find_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``doc_id`` and the ``PASSAGE_FIELDS`` for each passage that also occurs in a document with a smaller id.

    Positions are zero-based word offsets, ends are exclusive, and passages may overlap. Words are compared by hash
    after ASCII lowercasing. Outside the passages, no two documents share ``min_words`` consecutive words.

    Repeats within a document and duplicate rows are ignored. Null texts are treated as empty, and rows with a null id
    are dropped.
    """
    texts = select_texts_with_id(docs)
    candidates = map_matches(
        texts,
        rules.seed_words,
        lambda matches: [_find_candidates(matches, rules)],
        _CANDIDATES_SCHEMA,
    )
    chains = candidates.select("doc_id", inline("chains"))
    shared_spans = candidates.select("doc_id", "stretches").dropna()
    candidate_ids = save_narrow(
        candidates.select("doc_id").union(chains.select("source_id")).distinct()
    )
    words = checkpoint_step(_hash_words(join_by_id(texts, candidate_ids, "left_semi")))

    aligned_passages = save_narrow(_align_chains(chains, words, rules))
    exact_matches = _match_first_occurrences(
        _seed_uncovered_runs(shared_spans, aligned_passages, words, rules.min_words)
    )
    known_passages = aligned_passages.unionByName(
        _merge_overlapping_runs(exact_matches, rules.min_words)
    )
    anchors_df = candidates.select("doc_id", "anchors").dropna().join(words, "doc_id")
    anchors_df = checkpoint_step(
        extract_anchor_seeds(
            anchors_df.join(_collect_spans(known_passages), "doc_id", "left"), rules
        )
    )
    anchor_passages = align_open_anchors(anchors_df, words, rules, _PASSAGES_SCHEMA)
    passages = save_narrow(known_passages.unionByName(anchor_passages).distinct())
    release(
        candidates,
        candidate_ids,
        words,
        aligned_passages,
        exact_matches,
        anchors_df,
        anchor_passages,
    )
    return passages


def drop_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from each ``text``, keeping only first occurrences.

    Also returns ``doc_id``, ``n_words``, ``removed_words``, ``passages`` and ``shares_passage``, which is true for
    source documents too. A passage is removed along with its trailing whitespace; all other text is unchanged. Null
    texts are returned as empty strings, and rows are deduplicated by id.
    """
    passages = find_repeated_passages(docs, rules)
    doc_passages = passages.select("doc_id", struct(*PASSAGE_FIELDS).alias("passage"))
    doc_passages = doc_passages.unionByName(
        passages.select(col("source_id").alias("doc_id")), allowMissingColumns=True
    )
    passage_lists = doc_passages.groupBy("doc_id").agg(
        sort_array(collect_list("passage")).alias("passages")
    )
    is_first_row = (
        row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")) == 1
    )
    texts = (
        select_texts_with_id(docs)
        .withColumn("once", is_first_row)
        .filter("once")
        .drop("once")
    )

    def remove_passages(batches):
        for block in iter_text_blocks(batches):
            words = WordSpans.of(block["text"])
            rows = block.to_pylist()
            for row, start, end in zip(rows, words.bounds, words.bounds[1:]):
                row.update(
                    n_words=end - start,
                    removed_words=0,
                    shares_passage=row["passages"] is not None,
                )
                row["passages"] = row["passages"] or []
                if row["passages"]:
                    removal_mask = _coverage_mask(row["passages"], end - start)
                    row["removed_words"] = removal_mask.sum()
                    row["text"] = _remove_words(
                        row["text"], words.starts[start:end], removal_mask
                    )
            yield rows

    schema = (
        "doc_id long, shares_passage boolean, n_words long, removed_words long, "
        f"passages {passage_lists.schema['passages'].dataType.simpleString()}, text string"
    )
    return map_batches(
        texts.join(passage_lists, "doc_id", "left"), remove_passages, schema
    )


def _coverage_mask(spans: list[dict], word_count: int) -> np.ndarray:
    is_covered = np.zeros(word_count, bool)
    for span in spans:
        is_covered[span["start"] : span["end"]] = True
    return is_covered


def _remove_words(text: str, word_starts: np.ndarray, removal_mask: np.ndarray) -> str:
    encoded = text.encode()
    stripped = encoded.lstrip()
    lengths = np.diff(word_starts - word_starts[0], append=len(stripped))
    return (
        encoded[: -len(stripped)]
        + np.frombuffer(stripped, np.uint8)[np.repeat(~removal_mask, lengths)].tobytes()
    ).decode()


def _sliding_reduce(reduce_fn: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_seed_lists(
    doc_ids, rows: np.ndarray, seeds: np.ndarray, positions: np.ndarray
) -> dict:
    """Build the ``_SEEDS_SCHEMA`` columns from seeds sorted by row and position."""
    order = np.argsort(seeds, kind="stable")
    is_first = np.zeros(len(seeds), bool)
    is_first[order[find_run_starts(seeds[order], rows[order])]] = True
    bounds = np.searchsorted(rows, np.arange(len(doc_ids) + 1))
    columns = {
        "seed": seeds.view(np.int64),
        "place": positions.astype(np.int32),
        "is_first": is_first,
    }
    return {
        "doc_id": doc_ids,
        **{name: to_list_array(values, bounds) for name, values in columns.items()},
    }


def _match_first_occurrences(seed_lists: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``place``, ``source_id`` and ``source_place`` for each seed found in multiple documents.

    Seeds are pre-aggregated within each task, and both join sides are materialized so Spark can split a skewed key.
    """
    seed_lists = checkpoint_step(seed_lists)
    seeds = seed_lists.select("doc_id", inline(arrays_zip("seed", "place", "is_first")))
    first_occurrences = (
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by("place", "doc_id").alias("source_place"),
            F.max("doc_id").alias("last"),
        )
    )
    shared_seeds = save_narrow(
        first_occurrences.filter("source_id < last").drop("last")
    )
    matches = checkpoint_step(
        seeds.join(shared_seeds, "seed").select(
            "doc_id", "place", "source_id", "source_place"
        )
    )
    release(seed_lists, shared_seeds)
    return matches


def _find_candidates(matches: SeedMatches, rules: PassageConfig) -> list[dict]:
    """Return a ``_CANDIDATES_SCHEMA`` row for each document with at least one candidate."""
    candidates = defaultdict(lambda: defaultdict(list))
    for name, find_fn in (
        ("chains", _find_chains),
        ("stretches", _find_shared_spans),
        ("anchors", anchors),
    ):
        for doc_id, candidate in find_fn(matches, rules):
            candidates[doc_id][name].append(candidate)
    return [{"doc_id": doc_id, **fields} for doc_id, fields in candidates.items()]


def _series(
    positions: np.ndarray, max_gap: int, min_span: int, *keys: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return the first and last index of each equal-key run with gaps up to ``max_gap`` spanning at least ``min_span``."""
    first_idx = find_run_starts(
        np.cumsum(np.diff(positions, prepend=0) > max_gap), *keys
    )
    last_idx = first_idx + np.diff(first_idx, append=len(positions)) - 1
    meets_min_span = positions[last_idx] - positions[first_idx] >= min_span
    return zip(first_idx[meets_min_span], last_idx[meets_min_span])


def _find_chains(
    matches: SeedMatches, rules: PassageConfig
) -> Iterator[tuple[int, dict]]:
    """Yield chains long enough for a passage. A document-source pair has at most one match per word of the document."""
    repeat_idx = np.flatnonzero(matches.source_id < matches.doc_id)
    repeat_idx = repeat_idx[np.argsort(matches.source_id[repeat_idx], kind="stable")]
    doc_ids, positions, source_ids, source_positions = (
        column[repeat_idx] for column in matches[:4]
    )
    for first, last in _series(
        positions, MAX_GAP_WORDS, rules.least_spread, doc_ids, source_ids
    ):
        xs = positions[first : last + 1]
        ys = source_positions[first : last + 1]
        for chain_idx in find_collinear_chains(xs, ys, rules.seed_words):
            if xs[chain_idx[-1]] - xs[chain_idx[0]] >= rules.least_spread:
                endpoints = chain_idx[run_ends(xs[chain_idx], ys[chain_idx])]
                chain = {
                    "source_id": source_ids[first],
                    "doc_places": xs[endpoints],
                    "source_places": ys[endpoints],
                }
                yield doc_ids[first], chain


def _islands(matches: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Return the ``first`` and ``last`` position of each island of matches with gaps of at most ``max_gap`` words."""
    window = Window.partitionBy(*keys).orderBy("place")
    with_gap_flags = matches.withColumn(
        "jump", col("place") - lag("place").over(window) > max_gap
    )
    islands = with_gap_flags.withColumn(
        "island", count_if("jump").over(window)
    ).groupBy(*keys, "island")
    return islands.agg(F.min("place").alias("first"), F.max("place").alias("last"))


def _find_shared_spans(
    matches: SeedMatches, rules: PassageConfig
) -> Iterator[tuple[int, dict]]:
    """Yield the spans in which every seed is shared. Every exact duplicate passage lies within one."""
    for first, last in _series(
        matches.place, 1, rules.min_words - rules.seed_words, matches.doc_id
    ):
        yield matches.doc_id[first], {
            "start": matches.place[first],
            "end": matches.place[last] + rules.seed_words,
        }


def _hash_words(texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its ``words`` as four-byte hashes, so excerpts can be extracted with ``substring``."""

    def hash_words(batches):
        for block in iter_text_blocks(batches):
            words = WordSpans.of(block["text"], fold_case=True)
            doc_hashes = np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])
            yield {
                "doc_id": block["doc_id"],
                "words": [hashes.tobytes() for hashes in doc_hashes],
            }

    return map_batches(texts, hash_words, "doc_id long, words binary")


def _align_chains(
    chains: DataFrame, words: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Align each chain's document and source excerpts, keeping alignments that meet the length and edit thresholds."""
    for side in ("doc", "source"):
        start = greatest(array_min(f"{side}_places") - MAX_GAP_WORDS, lit(0))
        length = array_max(f"{side}_places") + rules.seed_words + MAX_GAP_WORDS - start
        excerpt_cols = {
            f"{side}_offset": start,
            f"{side}_words": substring("words", 4 * start + 1, 4 * length),
        }
        chains = (
            chains.join(words.toDF(f"{side}_id", "words"), f"{side}_id")
            .withColumns(excerpt_cols)
            .drop("words")
        )

    def align_row(row: dict):
        doc_words, source_words = (
            np.frombuffer(row[name], np.uint32).tolist()
            for name in ("doc_words", "source_words")
        )
        dx, dy = row["doc_offset"], row["source_offset"]
        chain = [
            (x - dx, y - dy) for x, y in zip(row["doc_places"], row["source_places"])
        ]
        for (x, y), (end_x, end_y), edits in align_chain(
            doc_words, source_words, chain, rules.min_words, rules.max_edit_share
        ):
            values = (x + dx, end_x + dx, row["source_id"], y + dy, end_y + dy, edits)
            yield {"doc_id": row["doc_id"], **dict(zip(PASSAGE_FIELDS, values))}

    def align_batches(batches):
        for block in iter_text_blocks(batches, column="doc_words"):
            yield [passage for row in block.to_pylist() for passage in align_row(row)]

    return map_batches(chains, align_batches, _PASSAGES_SCHEMA)


def _seed_uncovered_runs(
    shared_spans: DataFrame, passages: DataFrame, words: DataFrame, width: int
) -> DataFrame:
    """Build seeds from every n-gram of ``width`` words that lies within a shared span and outside all passages."""

    def generate_seeds(batches):
        for block in iter_text_blocks(batches, column="words"):
            docs = block.to_pylist()
            # Append a masked sentinel word to each document so that no n-gram crosses a document boundary.
            doc_hashes = [
                np.frombuffer(doc["words"] + bytes(4), np.uint32) for doc in docs
            ]
            uncovered_masks = [
                np.append(
                    _coverage_mask(doc["stretches"], word_count)
                    & ~_coverage_mask(doc["passages"] or [], word_count),
                    False,
                )
                for doc, word_count in ((doc, len(doc["words"]) // 4) for doc in docs)
            ]
            rows, positions = spread(np.array([len(hashes) for hashes in doc_hashes]))
            valid_starts = np.flatnonzero(
                _sliding_reduce(np.minimum, np.concatenate(uncovered_masks), width)
            )
            seeds = window_hashes(np.concatenate(doc_hashes).astype(np.uint64), width)
            yield _build_seed_lists(
                block["doc_id"],
                rows[valid_starts],
                seeds[valid_starts],
                positions[valid_starts],
            )

    return map_batches(
        shared_spans.join(words, "doc_id").join(
            _collect_spans(passages), "doc_id", "left"
        ),
        generate_seeds,
        _SEEDS_SCHEMA,
    )


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("passages")
    )


def _merge_overlapping_runs(matches: DataFrame, width: int) -> DataFrame:
    """Merge overlapping matches of ``width`` words into passages. The matches are exact, so no alignment is needed."""
    repeats = matches.filter("source_id < doc_id").withColumn(
        "shift", col("source_place") - col("place")
    )
    start = col("first")
    end = col("last") + width
    shift = col("shift")
    islands = _islands(repeats, ["doc_id", "source_id", "shift"], width)
    passages = islands.select(
        "doc_id", start, end, "source_id", start + shift, end + shift, lit(0)
    )
    return passages.toDF("doc_id", *PASSAGE_FIELDS)
