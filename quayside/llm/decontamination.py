"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Items and documents are converted to templates, whose token windows are joined by hash. Matching
windows with the same relative offset form an *alignment*. An alignment counts as a reparameterised
item only if its slot mapping is consistent: each item value always maps to the same replacement,
and distinct names stay distinct. Exact window matches count regardless of this check.

Two kinds of window would produce too many matches: *dense* windows, which are mostly slots (e.g. a
table row), and *shared* windows, which occur in items with different templates (e.g. an
instruction). These only extend an alignment anchored by another window. A template with no anchors
is looked up by its rarest window and must match in full. This keeps boilerplate common to many
items and documents from causing a join explosion.

A text with multi-word numbers or names is matched both as is and with each of them merged into one
slot, so ``Ann`` can become ``Mary Lee`` without breaking the alignment. Each such *layout* is
compared in its original and case-insensitive *forms*. Documents have one extra form, in which any
word that never appears near a name in the benchmark is treated as a possible lowercase name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.frames import identity, join_on_identity, store
from quayside.llm.tasks import Batches, map_batches, sanitize_text, text_slices
from quayside.llm.templates import LITERAL, NAME, Templates
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import temporary_folder

# The Bloom filter uses one 64-bit word per benchmark window, capped at this many words (64 MB).
_MOST_FILTER_WORDS = 1 << 23
_FILTER_SHIFTS = (40, 46, 52, 58)

# Window roles. Anchors can match anywhere; extensions only at the position an alignment expects.
# A seed is the lookup window for a template with no anchors. Extension keys are bitwise inverted
# so the Bloom filter can distinguish them from seeds.
_ANCHOR, _SEED, _EXTENSION = range(3)

# Each window carries three digests: ``template`` (its own template), ``family`` (its item's most
# general template) and ``twins`` (the plain template, including its pattern of repeated values).
_ITEM_COLUMNS_DDL = """kinds array<int>, n_tokens long, item_tokens long, family long, twins long,
    template long"""

# (role, keys of all windows, start positions of the windows with that role)
_SelectedWindows = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover the whole item, or at least ``least_covered``
    of its tokens excluding shared windows. An item shorter than ``window`` is a single window.
    Items shorter than ``least_tokens`` require an exact match, since changing their values makes
    a different question. An alignment may have at most ``most_conflicts`` slot conflicts.
    """

    window: int = 8
    least_covered: int = 13
    least_tokens: int = 5
    most_conflicts: int = 0

    def __post_init__(self):
        if not 1 <= self.least_tokens <= self.window:
            raise ValueError("least_tokens must lie between 1 and the window")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Output columns are ``doc_id``, ``item_id``, ``coverage`` (the fraction of item tokens matched),
    ``reparameterised`` (whether some tokens matched only with different slot values),
    ``first_token`` and ``last_token`` (the span of the match in the document), and
    ``item_tokens``. Every item with at least one token is searched. Items that differ only in slot
    values are *twins*: an exact copy is reported under its own id, and a reparameterised match
    under the smallest id. Templates with only slots and at most two stop words must match exactly.

    Texts are searched in full. Null and empty texts never match. A null id is treated like any
    other id, and both inputs are deduplicated by id and text. Other columns are not read. The
    result is empty if either input is empty.
    """
    leaks = _find_leaks(docs, benchmark, rule, id_col, text_col)
    return leaks.select("identity.doc_id", *leaks.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    min_item_tokens: int = 4,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns.

    Items shorter than ``min_item_tokens``, such as "yes or no", are ignored as common phrases.
    """
    leaks = _find_leaks(docs, benchmark, rule, id_col, text_col)
    flagged = (
        leaks.filter(F.col("item_tokens") >= min_item_tokens)
        .select("identity")
        .distinct()
    )
    return join_on_identity(docs, flagged, id_col, text_col, "left_anti")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, id_col: str, text_col: str
) -> DataFrame:
    spark = docs.sparkSession
    with temporary_folder(spark) as tmp_dir:
        items = _select_id_and_text(benchmark, "item_id", "text").distinct()
        windows = store(
            _map_windows(items, partial(_item_windows, rule), _ITEM_COLUMNS_DDL),
            tmp_dir,
        )
        windows = store(_with_roles(windows), tmp_dir).withColumnsRenamed(
            {"identity": "item", "position": "item_position", "values": "item_values"}
        )
        # The Bloom filter rejects nearly all corpus windows before they are emitted as rows.
        widths = [
            width for (width,) in windows.select(F.size("kinds")).distinct().collect()
        ]
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(windows))
        prefilter = partial(_candidate_windows, widths, bloom)
        location_ddl = "first_token long, last_token long, layout long, form long"
        candidates = store(
            _map_windows(
                _select_id_and_text(docs, id_col, text_col), prefilter, location_ddl
            ),
            tmp_dir,
        )
        return store(_score_matches(_matches(candidates, windows), rule))


def _select_id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(identity(id_col, text_col), sanitize_text(text_col).alias("text"))


def _map_windows(texts: DataFrame, batch_fn, extra_ddl: str) -> DataFrame:
    identity_type = texts.schema["identity"].dataType.simpleString()
    base_ddl = f"identity {identity_type}, position long, key long, role long, values array<long>"
    return map_batches(texts, batch_fn, f"{base_ddl}, {extra_ddl}")


def _window_rows(
    batch: pa.RecordBatch,
    templates: Templates,
    width: int,
    role: int,
    keys: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    text_indices, starts, positions = templates.windows(starts, width)
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    values = templates.values.view(np.int64)
    kinds = templates.kinds
    text_starts = templates.offsets[templates.bounds[text_indices]]
    columns = {
        "identity": batch["identity"].take(text_indices),
        "position": starts - templates.bounds[text_indices],
        "key": keys[starts].view(np.int64),
        "role": np.full(len(starts), role, np.int64),
        "values": pa.ListArray.from_arrays(offsets, values[positions].ravel()),
        "kinds": pa.ListArray.from_arrays(
            offsets, kinds[positions].ravel().astype(np.int32)
        ),
        "n_tokens": np.diff(templates.bounds)[text_indices],
        "first_token": templates.offsets[starts] - text_starts,
        "last_token": templates.offsets[starts + width] - text_starts - 1,
    }
    return pa.record_batch(columns)


def _template_variants(batch: pa.RecordBatch) -> tuple[Templates, ...]:
    """Return three template layouts: plain, joined, and joined ignoring capitalisation."""
    plain = Templates.of(batch["text"].cast(pa.string()))
    return plain, plain.joined(), plain.without_names().joined()


def _item_windows(rule: LeakRule, batches: Batches) -> Batches:
    """Yield the windows of every item form. Only dense windows are extensions at this stage."""
    for chunk in (
        batch[span] for batch in batches for span in text_slices(batch["text"])
    ):
        plain, joined, _ = layouts = _template_variants(chunk)
        item_columns = {
            "item_tokens": np.diff(plain.bounds),
            "family": np.where(
                np.diff(joined.bounds), joined.digests(), plain.digests()
            ),
            "twins": plain.digests(with_repeats=True),
        }
        for templates in (form for layout in layouts for form in layout.forms()):
            item_columns["template"], sizes = templates.digests(), np.diff(
                templates.bounds
            )
            n_fixed = templates.fixed_words(templates.bounds[:-1], sizes)
            is_specific = (n_fixed >= _min_fixed_words(rule.window)) | (
                templates.content_words() > 0
            )
            is_literal = n_fixed == item_columns["item_tokens"]
            is_searchable = is_literal | (is_specific & (sizes >= rule.least_tokens))
            widths = np.minimum(sizes, rule.window) * is_searchable
            for width in set(widths.tolist()) - {0}:
                keys = templates.window_keys(width)
                starts = templates.window_starts(np.flatnonzero(widths == width), width)
                is_dense = templates.fixed_words(starts, width) < _min_fixed_words(
                    width
                )
                for role, selected in (
                    (_ANCHOR, starts[~is_dense]),
                    (_EXTENSION, starts[is_dense]),
                ):
                    windows = _window_rows(
                        chunk, templates, width, role, keys, selected
                    )
                    for name, values in item_columns.items():
                        windows = windows.append_column(
                            name, values[templates.texts_at(selected)]
                        )
                    yield windows.drop_columns(["first_token", "last_token"])


def _with_roles(windows: DataFrame) -> DataFrame:
    """Assign each window its final ``role`` and an ``is_own`` flag (true if it is not shared).

    In each ``twins`` group, the item with the smallest identity represents the group's templates.
    The others keep only their literal windows, marked ``is_own`` only if unique to that item.
    """
    representatives = windows.groupBy("twins").agg(
        F.min("identity").alias("first_twin")
    )
    key_stats = (
        windows.select("key", "identity", "family")
        .distinct()
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.expr("min(family) = max(family) AS in_one_family"),
        )
    )
    by_template = Window.partitionBy("identity", "template")
    rarity = F.expr("struct(n_fixed = 0, n_items, -n_fixed, position)")
    classified = (
        lookup_join(lookup_join(windows, representatives, "twins"), key_stats, "key")
        .withColumn("n_fixed", F.expr(f"size(filter(kinds, kind -> kind = {LITERAL}))"))
        .filter("identity = first_twin OR n_tokens = item_tokens")
        .withColumn(
            "is_literal", F.every(F.col("n_fixed") == F.size("kinds")).over(by_template)
        )
        .filter("identity = first_twin OR is_literal")
        .withColumn(
            "is_own", F.expr("n_items = 1 OR in_one_family AND identity = first_twin")
        )
        .withColumn("anchors", F.expr(f"is_own AND role = {_ANCHOR}"))
        .withColumn("is_anchored", F.max("anchors").over(by_template))
        .withColumn(
            "seeds", ~F.col("is_anchored") & (rarity == F.min(rarity).over(by_template))
        )
    )
    roles = f"array_compact(array(if(anchors, {_ANCHOR}, {_EXTENSION}), if(seeds, {_SEED}, NULL)))"
    output_cols = (
        "identity",
        "position",
        "values",
        "kinds",
        "n_tokens",
        "item_tokens",
        "is_own",
    )
    return (
        classified.selectExpr(*output_cols, "key", f"explode({roles}) AS role")
        .withColumn("key", F.expr(f"if(role = {_EXTENSION}, ~key, key)"))
        .distinct()
    )


def _min_fixed_words(width: int) -> int:
    """Return the number of literal words below which a window is considered dense."""
    return (width - 1) // 2


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all window keys and the literal words of windows containing a name.

    Each entry sets four bits in one word. A more saturated filter sends more false positives to
    the join.
    """
    is_near_name = f"kinds[place] = {LITERAL} AND array_contains(kinds, {NAME})"
    literals = f"filter(item_values, (value, place) -> {is_near_name})"
    keys = windows.selectExpr(f"explode(array_append({literals}, key)) AS key")
    size = min(1 << max(windows.count(), 1 << 15).bit_length(), _MOST_FILTER_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    words = (
        keys.groupBy(F.col("key").bitwiseAND(size - 1))
        .agg(F.bit_or(F.expr(mask)))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _candidate_windows(
    widths: list[int], bloom: Broadcast, batches: Batches
) -> Batches:
    for chunk in (
        batch[span] for batch in batches for span in text_slices(batch["text"])
    ):
        *with_names, without_names = _template_variants(chunk)
        layouts = [
            _with_guessed_form(templates, bloom.value) for templates in with_names
        ]
        for layout, forms in enumerate([*layouts, without_names.forms()[1:]]):
            for width in widths:
                for form, selected in _probe(forms, width, bloom.value):
                    candidates = _window_rows(chunk, forms[form], width, *selected)
                    yield (
                        candidates.drop_columns(["kinds", "n_tokens"])
                        .append_column("layout", pa.repeat(layout, len(candidates)))
                        .append_column("form", pa.repeat(form, len(candidates)))
                    )


def _with_guessed_form(
    templates: Templates, bloom: np.ndarray
) -> tuple[Templates, ...]:
    is_unknown = np.ones(len(templates.values), bool)
    is_unknown[_bloom_hits(bloom, templates.values)] = False
    original, *other_forms = templates.forms()
    return original, templates.with_names(is_unknown), *other_forms


def _probe(
    forms: tuple[Templates, ...], width: int, bloom: np.ndarray
) -> Iterator[tuple[int, _SelectedWindows]]:
    """Yield the windows that pass the Bloom filter, along with the index of their form."""
    prev_keys = None
    for form, templates in enumerate(forms):
        keys = templates.window_keys(width)
        is_guessed = (templates.kinds == NAME) & (forms[0].kinds != NAME)
        starts = _within_guess_limit(is_guessed, _bloom_hits(bloom, keys), width)
        text_indices = templates.texts_at(starts)
        all_starts = templates.window_starts(np.unique(text_indices), width)
        extensions = _within_guess_limit(
            is_guessed, all_starts[_bloom_hits(bloom, ~keys[all_starts])], width
        )
        if prev_keys is not None:
            # Skip windows already found in the previous form unless needed to anchor extensions.
            is_new = keys[starts] != prev_keys[starts]
            starts = starts[
                is_new | np.isin(text_indices, templates.texts_at(extensions))
            ]
        if len(starts):
            yield form, (_ANCHOR, keys, starts)
        if len(extensions):
            yield form, (_EXTENSION, ~keys, extensions)
        prev_keys = keys


def _within_guess_limit(
    is_guessed: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Filter out windows with too many guessed names.

    Almost any word could be a name, so allow only two in an eight-token window and one in six.
    """
    n_guessed = is_guessed[starts[:, None] + np.arange(width)].sum(axis=1)
    return starts[n_guessed <= max(width // 2 - 2, 0)]


def _bloom_hits(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the Bloom filter might contain."""
    keys = keys.view(np.int64)
    words = bloom[keys & (len(bloom) - 1)]
    hits = np.flatnonzero(words)
    for shift in _FILTER_SHIFTS:
        hits = hits[words[hits] >> (keys[hits] >> shift & 63) & 1 == 1]
    return hits


def _matches(likely: DataFrame, windows: DataFrame) -> DataFrame:
    """Join candidate document windows to item windows. Matches extending a seed inherit its role.

    Extensions join on position as well as key, to avoid a cross product of cells in tabular text.
    They must use their anchor's form, so a few equal cells cannot validate the rest of a row.
    """
    is_extension = F.col("role") == _EXTENSION
    key_matches = (
        likely.filter(~is_extension)
        .drop("role")
        .join(windows.filter(~is_extension), "key")
    )
    doc_keys = ["identity", "layout", "form"]
    item_keys = ["item", "n_tokens", "item_tokens"]
    role = f"if(role = {_SEED}, role, {_EXTENSION}) AS role"
    extensions = (
        key_matches.selectExpr(
            *doc_keys, *item_keys, role, "position - item_position AS shift"
        )
        .distinct()
        .join(windows.filter(is_extension).drop("role"), item_keys)
        .withColumn("position", F.col("item_position") + F.col("shift"))
        .join(likely.filter(is_extension).drop("role"), [*doc_keys, "position", "key"])
    )
    return key_matches.filter(F.col("role") == _ANCHOR).unionByName(
        extensions.drop("shift")
    )


def _score_matches(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Validate each alignment's slots, then compute item coverage from the valid alignments.

    Plain and joined templates are scored separately. The best pairing is kept, preferring plain
    on ties. Extensions that fail validation are ignored and do not reduce anchor coverage.
    Array sizes are bounded by item length, regardless of document length or window frequency.
    """
    slots = f"filter(arrays_zip(kinds, item_values, values), token -> token.kinds != {LITERAL})"
    anchor_slots = f"if(role = {_ANCHOR}, {slots}, NULL)"
    window_struct = """struct(item_position AS start, size(kinds) AS width, role, is_own,
        values = item_values AS is_copy, first_token, last_token)"""
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    # n_tokens distinguishes an item's joined template from its plain one, which is longer.
    pair_keys = "identity", "layout", "item", "n_tokens", "item_tokens"
    alignments = matches.groupBy(*pair_keys, shift).agg(
        F.collect_set(F.expr(window_struct)).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(F.expr(slots)))).alias("slots"),
        F.array_distinct(F.flatten(F.collect_set(F.expr(anchor_slots)))).alias(
            "anchor_slots"
        ),
    )
    checks = {
        "anchors_agree": _count_slot_conflicts("anchor_slots") <= rule.most_conflicts,
        "all_agree": _count_slot_conflicts("slots") <= rule.most_conflicts,
        "is_whole": F.expr(
            "size(array_distinct(windows.start)) > n_tokens - windows[0].width"
        ),
    }
    is_valid = f"""CASE role WHEN {_ANCHOR} THEN anchors_agree WHEN {_EXTENSION} THEN all_agree
        ELSE all_agree AND is_whole END"""
    coverage = (
        alignments.withColumns(checks)
        .select(*pair_keys, *checks, F.inline("windows"))
        .filter(f"is_copy OR {is_valid}")
        .withColumn("token", F.expr("explode(sequence(start, start + width - 1))"))
        .groupBy(*pair_keys)
        .agg(
            F.size(F.collect_set("token")).alias("n_found"),
            F.size(F.collect_set(F.expr("if(is_copy, token, NULL)"))).alias("n_copied"),
            F.size(F.collect_set(F.expr("if(is_own, token, NULL)"))).alias("n_own"),
            F.min("first_token").alias("first_token"),
            F.max("last_token").alias("last_token"),
        )
    )
    score_struct = """struct(n_found / n_tokens AS coverage, n_copied = n_found AS is_copy,
        layout = 0 AS is_plain, n_tokens, first_token, last_token)"""
    best_matches = (
        coverage.filter(f"n_found = n_tokens OR n_own >= {rule.least_covered}")
        .groupBy("identity", "item", "item_tokens")
        .agg(F.max(F.expr(score_struct)).alias("best"))
    )
    return best_matches.selectExpr(
        "identity",
        "item.doc_id AS item_id",
        "best.coverage",
        "NOT best.is_copy AS reparameterised",
        "best.first_token",
        "best.last_token",
        "item_tokens",
    )


def _count_slot_conflicts(slots: str) -> Column:
    """Count slot conflicts: one item value mapped to several values, or several names to one."""
    names = f"filter({slots}, slot -> slot.kinds = {NAME})"
    return F.expr(
        f"""size(array_distinct(transform({slots}, slot -> struct(slot.item_values, slot.values))))
        - size(array_distinct({slots}.item_values))
        + size({names}) - size(array_distinct({names}.values))"""
    )
