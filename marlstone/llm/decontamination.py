"""Benchmark decontamination with DataFrame operations only, including items with changed numbers, names or units.

Sliding windows over each text's tokens and template are joined to the benchmark windows by hash. Windows that match at
the same offset form an alignment. Token alignments are always valid. A template alignment is valid if its slots are
substituted consistently: equal values in the item stay equal, and distinct names stay distinct. Verbatim matching
ignores punctuation, whitespace and case.

Items are deduplicated into forms, and each form is joined once. A token form groups items with identical tokens. A
template form groups a family: items with the same template and the same pattern of repeated slot values. A window
shared by many forms, such as a boilerplate instruction, is not evidence for any of them.

Two rules prevent false positives between numeric tables or lists of names. A template alignment must cover
``MIN_LITERALS`` literal symbols (non-slot words or unchanged names), and a window containing only slots must match
verbatim.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import optimization_barrier, array_literal
from marlstone.llm.documents import pack_columns, row_key, text_or_empty, unpack_columns
from marlstone.llm.templates import (
    LONE_TOKEN_PATTERN,
    NAME,
    SLOT_WORDS,
    SlotWords,
    is_slot,
    slot_values,
    with_templates,
)
from marlstone.operators.joins import join_by_key, lookup_join
from marlstone.workspace import materialize, ensure_min_partitions, store

# Shorter templates match too many texts by chance, so their items are only matched verbatim.
MIN_TEMPLATE_LENGTH = 4
# A single word, such as the "and" before the last entry, cannot distinguish lists of names or numbers.
MIN_LITERALS = 2

# Maximum Bloom filter size in 64-bit cells. A saturated filter only lets more windows through to the join.
MAX_BITMAP_CELLS = 1 << 21
_CELLS_PER_PAGE = 1024


@dataclass(frozen=True)
class _Index:
    """Benchmark index: the item ``forms``, their anchor windows, and a Bloom filter over all their windows.

    Each form lists its ``shared`` windows and the ``own`` positions that no shared window covers. A form with no such
    positions must match in full. It is anchored on its rarest windows, and the rest are looked up at the same offset.
    """

    forms: DataFrame
    anchors: DataFrame
    kinds: list[dict]
    has_wholes: bool
    may_hold: Column

    @classmethod
    def of(
        cls,
        benchmark: DataFrame,
        window_size: int,
        max_forms_per_window: int,
        slot_words: SlotWords,
    ) -> "_Index":
        forms = store(_build_benchmark_forms(benchmark, window_size, slot_words))
        # Placeholders sort after all digits and before all words.
        has_word = ~is_slot(F.array_max("symbols"))
        windows = store(
            _hash_windows(forms).filter(has_word).select("form", "start", "hash")
        )
        form_counts = windows.groupBy("hash").agg(
            F.count_distinct("form").alias("forms")
        )
        flagged_windows = lookup_join(
            windows,
            materialize(form_counts.filter(F.col("forms") > max_forms_per_window)),
            ["hash"],
        )
        is_shared = F.col("forms").isNotNull()
        window_key = F.struct("start", "hash")
        form_stats = flagged_windows.groupBy("form").agg(
            F.collect_list(F.when(is_shared, window_key)).alias("shared"),
            F.min(F.struct("forms", "start", "hash")).alias("rarest"),
            F.count("*").alias("windows"),
        )
        shared_positions = F.flatten(
            F.transform(
                "shared.start",
                lambda start: F.sequence(start, start + F.col("width") - 1),
            )
        )
        unshared_positions = F.array_except(
            F.sequence(F.lit(1), F.size(_symbols())), shared_positions
        )
        forms = store(
            join_by_key(forms, form_stats, "form").withColumns(
                {"own": unshared_positions, "length": F.size(_symbols())}
            )
        )

        rarest_windows = forms.filter("rarest.forms is not null").select(
            "form", "rarest.start", "rarest.hash"
        )
        aggregations = (
            F.collect_set(F.struct("is_template", "width")),
            F.bool_or(F.size("own") == 0),
            F.sum("windows"),
        )
        kinds, needs_full_match, num_windows = forms.agg(*aggregations).first()
        anchors = (
            flagged_windows.filter(~is_shared)
            .select(rarest_windows.columns)
            .union(rarest_windows)
        )
        return cls(
            forms,
            anchors,
            [kind.asDict() for kind in sorted(kinds)],
            needs_full_match,
            _build_bloom_filter(windows, num_windows or 0),
        )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    token_threshold: int = 13,
    max_forms_per_window: int = 3,
    slot_words: SlotWords = SLOT_WORDS,
) -> DataFrame:
    """Return ``(doc, item, n_items, matched_tokens, reparameterised)`` for each document and matching item family.

    ``benchmark`` has ``item_id`` and ``text``; ``doc`` and ``item`` are row keys. Tokens in a window shared by more than
    ``max_forms_per_window`` forms are excluded. An item matches when valid alignments cover half of its remaining
    tokens, or ``token_threshold`` of them; if none remain, it must match in full. A complete copy is therefore always
    detected. An item shorter than ``window_size`` is a single window. A single-token item must occupy a whole line, and
    an item without tokens never matches.

    The corpus is scanned once. Only windows that pass a Bloom filter of the benchmark hashes are stored and joined.
    """
    index = _Index.of(benchmark, window_size, max_forms_per_window, slot_words)
    alignment_keys = ["doc", "form", "shift"]
    candidates = store(_find_candidate_windows(docs, index, slot_words))
    hits = lookup_join(candidates, index.anchors, ["hash"], "inner").withColumn(
        "shift", F.col("found_at") - F.col("start")
    )
    if index.has_wholes:
        full_match_forms = index.forms.filter(F.size("own") == 0).select(
            "form", "shared"
        )
        anchored = lookup_join(
            hits.select(alignment_keys).distinct(),
            full_match_forms,
            ["form"],
            "inner",
            costly_rows=True,
        )
        expected_windows = anchored.select(
            *alignment_keys, F.inline("shared")
        ).withColumn("found_at", F.col("start") + F.col("shift"))
        hits = hits.unionByName(
            expected_windows.join(candidates.hint("merge"), ["doc", "found_at", "hash"])
        )

    values = F.coalesce(slot_values(), F.array_repeat(F.lit(""), F.col("width")))
    symbols = F.transform(
        values,
        lambda value, i: F.struct(
            (F.col("start") + i).alias("at"), value.alias("found")
        ),
    )
    alignments = hits.groupBy(alignment_keys).agg(
        F.array_distinct(F.flatten(F.collect_list(symbols))).alias("covered")
    )
    form_alignments = lookup_join(
        alignments,
        index.forms.drop("tokens", "shared"),
        ["form"],
        "inner",
        costly_rows=True,
    )
    return _best_match_per_family(
        _filter_forms_by_coverage(form_alignments, token_threshold)
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_matches`` result for each input row.

    The best match is reported as ``item_id`` (the smallest on ties), ``matched_tokens`` and ``reparameterised``; these
    are null, 0 and false for a clean document. Null or empty texts are clean, as are all texts if the benchmark is
    empty. Rows with null or duplicate ids are each evaluated on their own text. Other columns are ignored.
    """
    best_match = F.min(
        F.struct(
            (-F.col("matched_tokens")).alias("fewest"),
            "reparameterised",
            F.col("item.id"),
        )
    )
    matches = find_matches(docs, benchmark, **options)
    doc_matches = matches.groupBy("doc").agg(
        F.sum("n_items").alias("n_items"), best_match.alias("best")
    )
    return lookup_join(
        docs.select(row_key().alias("doc")), materialize(doc_matches), ["doc"]
    ).select(
        F.col("doc.id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.col("best.id").alias("item_id"),
        F.zeroifnull(-F.col("best.fewest")).alias("matched_tokens"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, preserving all columns."""
    contaminated_keys = materialize(
        find_matches(docs, benchmark, **options).select("doc").distinct()
    )
    return unpack_columns(
        lookup_join(
            pack_columns(docs, doc=row_key()), contaminated_keys, ["doc"], "left_anti"
        )
    )


def _symbols() -> Column:
    return F.when(F.col("is_template"), F.col("template")).otherwise(F.col("tokens"))


def _hash_windows(texts: DataFrame) -> DataFrame:
    """Explode texts into sliding windows of length ``width``, each with its ``start``, ``symbols`` and ``hash``."""
    last_start = F.size(_symbols()) - F.col("width") + 1
    return (
        texts.withColumn(
            "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
        )
        .withColumn("symbols", F.slice(_symbols(), F.col("start"), F.col("width")))
        .withColumn("hash", F.xxhash64("is_template", "symbols"))
    )


def _build_benchmark_forms(
    benchmark: DataFrame, window_size: int, slot_words: SlotWords
) -> DataFrame:
    """Deduplicate items into one row per ``form``, with its ``family``, ``n_items`` and first ``item``."""
    texts = ensure_min_partitions(benchmark, "item_id").select(
        row_key("item_id").alias("item"), "text"
    )
    items = with_templates(texts, slot_words).withColumn(
        "stated", optimization_barrier(slot_values())
    )
    too_few_literals = (
        F.size(F.filter("template", lambda symbol: ~is_slot(symbol))) < MIN_LITERALS
    )
    repeat_pattern = F.zip_with(
        "template",
        "stated",
        lambda kind, value: F.when(is_slot(kind), F.array_position("stated", value)),
    )
    # If there are too few literal words, treat the names as part of the template.
    names = F.when(
        too_few_literals,
        F.zip_with(
            "template", "stated", lambda kind, value: F.when(kind == NAME, value)
        ),
    )
    template_flags = F.when(
        F.size("template") >= MIN_TEMPLATE_LENGTH, F.lit([False, True])
    ).otherwise(F.lit([False]))
    form_key = F.xxhash64(
        "family", F.when(~F.col("is_template"), F.col("tokens"))
    ).alias("form")
    first_item = F.min(F.struct("item", "tokens", "template", "stated")).alias("first")
    return (
        items.withColumn(
            "family",
            optimization_barrier(F.xxhash64("template", repeat_pattern, names)),
        )
        .withColumn(
            "is_template", F.explode(F.when(F.size("tokens") > 0, template_flags))
        )
        .groupBy(form_key, "family", "is_template")
        .agg(F.count_distinct("item").alias("n_items"), first_item)
        .select("form", "family", "is_template", "n_items", "first.*")
        .withColumn("width", F.least(F.size(_symbols()), F.lit(window_size)))
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> Column:
    """Build a Bloom filter predicate on ``hash``, backed by a single array in a scalar subquery."""
    num_cells = min(1 << num_windows.bit_length(), MAX_BITMAP_CELLS)
    cell_index = F.col("hash").bitwiseAND(num_cells - 1).cast("int")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    empty_cells = windows.sparkSession.range(num_cells).select("id", F.lit(0))
    cells = (
        windows.select(cell_index.alias("at"), bitmask.alias("bits"))
        .union(empty_cells)
        .groupBy("at")
        .agg(F.bit_or("bits"))
    )
    ordered_bits = F.sort_array(F.collect_list(F.struct("at", "bits")))["bits"]
    pages = (
        cells.toDF("at", "bits")
        .groupBy(F.floor(F.col("at") / _CELLS_PER_PAGE))
        .agg(ordered_bits)
        .toDF("at", "bits")
    )
    return (
        F.bitwise_not(
            pages.agg(F.flatten(ordered_bits)).scalar()[cell_index]
        ).bitwiseAND(bitmask)
        == 0
    )


def _find_candidate_windows(
    docs: DataFrame, index: _Index, slot_words: SlotWords
) -> DataFrame:
    """Return the windows that pass the Bloom filter. Template windows include their ``tokens`` and ``bounds``."""
    texts = with_templates(docs.select(row_key().alias("doc"), "text"), slot_words)
    texts = texts.select(
        "*",
        F.inline(
            array_literal(
                index.kinds, "array<struct<is_template: boolean, width: int>>"
            )
        ),
    )
    if any(kind["width"] == 1 for kind in index.kinds):
        standalone_tokens = F.regexp_extract_all(
            F.lower(text_or_empty()), F.lit(LONE_TOKEN_PATTERN), 1
        )
        texts = texts.withColumn(
            "tokens",
            optimization_barrier(
                F.when(F.col("width") == 1, standalone_tokens).otherwise(
                    F.col("tokens")
                )
            ),
        )
    bounds = F.when(
        F.col("is_template"), F.slice("bounds", F.col("start"), F.col("width") + 1)
    )
    tokens = F.slice("tokens", bounds[0] + 1, bounds[F.col("width")] - bounds[0])
    windows = (
        _hash_windows(texts)
        .withColumn("hash", optimization_barrier(F.col("hash")))
        .filter(index.may_hold)
    )
    window_cols = (
        F.col("start").alias("found_at"),
        bounds.alias("bounds"),
        tokens.alias("tokens"),
    )
    return windows.select("doc", "hash", "width", *window_cols)


def _filter_forms_by_coverage(alignments: DataFrame, token_threshold: int) -> DataFrame:
    """Return the forms that meet the coverage threshold in each document, with the covered fraction as ``share``."""

    def to_binding(symbol: Column) -> Column:
        item_fields = (
            F.try_element_at(name, symbol["at"]).alias(name)
            for name in ("template", "stated")
        )
        return F.struct(*item_fields, symbol["found"].alias("found"))

    symbols = F.col("symbols")
    needs_full_match = F.size("own") == 0
    slots = F.filter(symbols, lambda symbol: is_slot(symbol["template"]))
    has_min_literals = F.size(F.filter(symbols, _is_literal)) >= MIN_LITERALS
    positions = F.when(needs_full_match, F.col("covered.at")).otherwise(
        F.array_intersect("covered.at", "own")
    )
    metrics = {
        "needed": F.when(needs_full_match, F.col("length")).otherwise(
            F.least(F.size("own") / 2, F.lit(token_threshold))
        ),
        "possible": F.when(needs_full_match, F.col("length")).otherwise(F.size("own")),
        "is_changed": F.col("is_template")
        & F.exists(slots, lambda slot: slot["stated"] != slot["found"]),
    }
    group_cols = [
        "doc",
        "form",
        "family",
        "is_template",
        "item",
        "n_items",
        "needed",
        "possible",
    ]
    return (
        alignments.withColumn(
            "symbols", optimization_barrier(F.transform("covered", to_binding))
        )
        .filter(
            ~F.col("is_template") | (has_min_literals & _has_consistent_slots(slots))
        )
        .withColumns(metrics)
        .select(*group_cols, "is_changed", F.explode(positions).alias("at"))
        .groupBy(group_cols)
        .agg(
            F.size(F.collect_set("at")).cast("long").alias("matched"),
            F.max("is_changed").alias("is_changed"),
        )
        .filter("matched >= needed")
        .withColumn("share", F.col("matched") / F.col("possible"))
    )


def _best_match_per_family(forms: DataFrame) -> DataFrame:
    """Select the highest-coverage match per document and family, preferring verbatim matches on ties.

    A template match counts every item in its family.
    """
    is_template = F.col("is_template")
    uncovered_fraction = (1 - F.col("share")).alias("gap")
    n_items = F.coalesce(
        F.max(F.when(is_template, F.col("n_items"))), F.sum("n_items")
    ).alias("n_items")
    best_match = F.min(
        F.struct(uncovered_fraction, is_template, "item", "matched", "is_changed")
    ).alias("best")
    family_matches = forms.groupBy("doc", "family").agg(n_items, best_match)
    return family_matches.selectExpr(
        "doc",
        "best.item",
        "n_items",
        "best.matched as matched_tokens",
        "best.is_changed as reparameterised",
    )


def _is_literal(symbol: Column) -> Column:
    """Check for a non-slot word or an unchanged name. Names count because sentence-initial words are parsed as names."""
    return ~is_slot(symbol["template"]) | (
        (symbol["template"] == NAME) & (symbol["stated"] == symbol["found"])
    )


def _has_consistent_slots(slots: Column) -> Column:
    """Check that each original value maps to one replacement, and that distinct names map to distinct replacements."""
    bindings = F.array_distinct(slots)
    names = F.filter(bindings, lambda slot: slot["template"] == NAME)
    is_single_valued = F.size(F.array_distinct(bindings["stated"])) == F.size(bindings)
    return is_single_valued & (
        F.size(F.array_distinct(names["found"])) == F.size(names)
    )
