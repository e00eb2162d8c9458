"""Detect licence texts and notices by Dice similarity to templates over word bigrams.

The scan is a single per-row expression of built-in functions with the templates as literals, so it
needs no shuffle, join or Python UDF. A licence may span many paragraphs or sit inside a sentence,
so any window of consecutive words can match, regardless of layout.

The Dice coefficient of two sets is ``2 * overlap / (size_a + size_b)``, which bounds the search:

- To reach threshold ``t``, a window needs a fraction ``t / (2 - t)`` of a template's bigrams. A
  template is a candidate only if the whole text contains that many; most texts have no candidates.
- Adding a template bigram never lowers a score, so windows only need to start at the beginning of
  a run of template bigrams.
- A window stops growing once it has too many other bigrams or no template bigrams remain to add.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    flatten,
    format_string,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from airlytics.llm.license_templates import TEMPLATES

# Templates are embedded in the query plan, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 8_000_000

Templates = Sequence[tuple[str, str]]

_WORD = r"[\p{L}\p{N}]+"
# Opening phrases of a notice, all normalised to "licensed under".
_NOTICE_OPENING = (
    r"(?:this \w+ is )?(?:licensed|released|distributed|available) under"
    r"(?: the terms of)?(?: the| an?)?\b"
)
# A template with that opening and at most this many bigrams is a notice that only names a licence.
_NOTICE_BIGRAMS = 12
_SEPARATOR = r"[^\p{L}\p{N}]"
_UNDER_PREFIX = rf"\bunder{_SEPARATOR}+(?:(?:the|terms|of|an?){_SEPARATOR}+){{0,4}}"
_SENTENCE_START = r"(?:^|\n|[.!?]\s)[^\p{L}\p{N}\n]*"
_SENTENCE_END = rf"{_SEPARATOR}*?(?:$|\n|[.!?]\s)"
_HASH_SET_SCHEMA = "array<array<string>>"


def scan_licenses(
    documents: DataFrame,
    templates: Templates = tuple(TEMPLATES),
    *,
    threshold: float = 0.85,
    text: str = "text",
) -> DataFrame:
    """Match each text against ``templates``, a sequence of (licence name, template text) pairs.

    Add these columns to every row, replacing any existing columns of the same name:

    - ``license_matches``: the best ``license``, its ``dice`` coefficient and the normalised
      ``passage`` for each matching passage, sorted by descending score and then by name. Windows
      that overlap by more than a third of the longer one count as one passage; the best is kept.
    - ``licenses``: the sorted, distinct names of the matched licences.

    Both are empty if the text is null, empty or has no matches. Rows are scored independently, so
    duplicates get the same result. Empty input produces empty output.
    """
    if (
        sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters at a time."
        )
    template_array, vocabulary = _prepare_templates(documents.sparkSession, templates)

    def find_matches(words: Column) -> Column:
        def to_match(window: Column) -> Column:
            passage = array_join(
                F.slice(words, window["start"], window["length"] + 1), " "
            )
            order = window["order"]
            return _struct(
                order=order, license=window["license"], dice=-order, passage=passage
            )

        def find_windows(bigrams: Column) -> Column:
            def match_template(template: Column) -> Column:
                return F.filter(
                    _find_matching_windows(bigrams, template, threshold),
                    lambda window: ~template["notice"]
                    | _declares_license(col(text), to_match(window)["passage"]),
                )

            known_bigrams = array_distinct(_filter_bigrams(bigrams, vocabulary))
            candidates = _let(
                known_bigrams,
                lambda known: _find_candidate_templates(
                    known, template_array, threshold
                ),
            )
            return flatten(transform(candidates, match_template))

        return transform(
            _let(_let(_bigrams(words), find_windows), _suppress_overlapping_windows),
            to_match,
        )

    matches = sort_array(array_distinct(_let(_words(col(text)), find_matches)))
    ranked_matches = transform(matches, lambda match: match.dropFields("order"))
    names = sort_array(array_distinct(col("license_matches.license")))
    return documents.withColumn("license_matches", ranked_matches).withColumn(
        "licenses", names
    )


def _prepare_templates(
    spark: SparkSession, templates: Templates
) -> tuple[Column, Column]:
    """Build two literals: the templates' names and bigram sets, and their combined vocabulary."""
    template_texts = array(*(lit(text) for _, text in templates)).cast("array<string>")
    bigram_sets_col = transform(
        template_texts, lambda text: array_distinct(_let(_words(text), _bigrams))
    )
    (bigram_sets,) = spark.sql("SELECT 1").select(bigram_sets_col).first()
    entries = [
        {
            "license": name,
            "notice": bigrams[0] == "licensed under"
            and len(bigrams) <= _NOTICE_BIGRAMS,
            "size": len(bigrams),
            "bigrams": _build_hash_set(bigrams),
        }
        for (name, _), bigrams in zip(templates, bigram_sets)
        if bigrams
    ]
    vocabulary = _build_hash_set(
        {bigram for bigrams in bigram_sets for bigram in bigrams}
    )
    schema = f"array<struct<license: string, notice: boolean, size: int, bigrams: {_HASH_SET_SCHEMA}>>"
    return _json_literal(entries, schema), _json_literal(vocabulary, _HASH_SET_SCHEMA)


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _build_hash_set(bigrams: Collection[str]) -> list[list[str]]:
    """Bucket bigrams by CRC32, because Spark's array and map lookups are linear scans."""
    buckets = [[] for _ in range(len(bigrams) + 1)]
    for bigram in sorted(bigrams):
        buckets[zlib.crc32(bigram.encode()) % len(buckets)].append(bigram)
    return buckets


def _hash_set_contains(hash_set: Column, bigram: Column) -> Column:
    bucket = (crc32(bigram.cast("binary")) % F.size(hash_set)).cast("int")
    return array_contains(hash_set[bucket], bigram)


def _filter_bigrams(bigrams: Column, hash_set: Column) -> Column:
    return F.filter(bigrams, lambda bigram: _hash_set_contains(hash_set, bigram))


def _normalize_text(text: Column) -> Column:
    lowercased = replace(lower(coalesce(text, lit(""))), lit("licenc"), lit("licens"))
    normalized = regexp_replace(lowercased, _NOTICE_OPENING, "licensed under")
    return when(text.rlike("(?i) under"), normalized).otherwise(lowercased)


def _words(text: Column) -> Column:
    return regexp_extract_all(_normalize_text(text), lit(_WORD), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, greatest(F.size(words) - 1, lit(0)))
    return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))


def _find_candidate_templates(
    bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Return templates that share enough bigrams with the text, with that count as ``common``."""

    def count_overlap(template: Column) -> Column:
        return F.size(array_intersect(bigrams, flatten(template["bigrams"])))

    def is_candidate(template: Column) -> Column:
        has_enough_bigrams = _can_meet_threshold(F.size(bigrams), template, threshold)
        return has_enough_bigrams & _can_meet_threshold(
            count_overlap(template), template, threshold
        )

    return transform(
        F.filter(templates, is_candidate),
        lambda t: t.withField("common", count_overlap(t)),
    )


def _find_matching_windows(
    bigrams: Column, template: Column, threshold: float
) -> Column:
    """Return the best window starting at each run of template bigrams if it meets the threshold."""
    template_bigrams = template["bigrams"]

    def get_run_start(bigram: Column, i: Column) -> Column:
        continues_run = coalesce(
            _hash_set_contains(template_bigrams, get(bigrams, i - 1)), lit(False)
        )
        return when(
            _hash_set_contains(template_bigrams, bigram) & ~continues_run, i + 1
        )

    def group_starts(starts: Column) -> Column:
        size = sqrt(template["size"]).cast("int")
        chunks = transform(
            starts, lambda _, i: when(i % size == 0, F.slice(starts, i + 1, size))
        )
        return F.filter(chunks, isnotnull)

    # Any prose shares some bigrams with a long template by chance, so prune start positions in groups.
    def group_can_match(starts: Column) -> Column:
        first = array_min(starts)
        last = array_max(starts)
        span = F.slice(
            bigrams,
            first,
            last - first + _max_window_length(bigrams, last, template, threshold),
        )
        return _can_meet_threshold(
            F.size(_filter_bigrams(array_distinct(span), template_bigrams)),
            template,
            threshold,
        )

    def find_best_window(start: Column) -> Column:
        search_span = F.slice(
            bigrams, start, _max_window_length(bigrams, start, template, threshold)
        )
        return _let(search_span, lambda span: _best_prefix(span, start, template))

    groups = _let(F.filter(transform(bigrams, get_run_start), isnotnull), group_starts)
    scored_windows = transform(
        flatten(F.filter(groups, group_can_match)), find_best_window
    )
    return F.filter(scored_windows, lambda window: -window["order"] >= threshold)


def _max_window_length(
    bigrams: Column, start: Column, template: Column, threshold: float
) -> Column:
    """Use exponential search to bound the length of the best matching window from ``start``."""

    def double_length(state: Column, _: Column) -> Column:
        length = state["length"]
        max_overlap = template["common"]

        def cannot_improve(seen_bigrams: Column) -> Column:
            def should_stop(overlap: Column) -> Column:
                max_dice = _dice_coefficient(
                    max_overlap, max_overlap + F.size(seen_bigrams) - overlap, template
                )
                return (overlap == max_overlap) | (max_dice < threshold)

            return _let(
                F.size(_filter_bigrams(seen_bigrams, template["bigrams"])), should_stop
            )

        at_end = start + length > F.size(bigrams)
        is_final = at_end | _let(
            array_distinct(F.slice(bigrams, start, length)), cannot_improve
        )
        final_state = when(
            state["final"] | is_final, _struct(length=length, final=lit(True))
        )
        return final_state.otherwise(_struct(length=length * 2, final=lit(False)))

    steps = sequence(lit(0), log2(F.size(bigrams)).cast("int"))
    initial_state = _struct(
        length=(template["size"] / 2 + 1).cast("int"), final=lit(False)
    )
    return aggregate(steps, initial_state, double_length)["length"]


def _best_prefix(span: Column, start: Column, template: Column) -> Column:
    """Return the shortest top-scoring prefix of ``span`` as a window. Windows sort best first."""

    def extend_prefix(state: Column, bigram: Column) -> Column:
        def update_state(overlap: Column) -> Column:
            size = state["size"] + 1
            dice = _dice_coefficient(overlap, size, template)
            last_bigram = when(dice > state["dice"], bigram).otherwise(state["last"])
            best_dice = greatest(dice, state["dice"])
            return _struct(size=size, common=overlap, dice=best_dice, last=last_bigram)

        return _let(
            state["common"]
            + _hash_set_contains(template["bigrams"], bigram).cast("int"),
            update_state,
        )

    def to_window(state: Column) -> Column:
        length = array_position(span, state["last"]).cast("int")
        sort_keys = dict(
            order=-state["dice"], license=template["license"], longest_first=-length
        )
        return _struct(**sort_keys, start=start, length=length)

    # array_distinct preserves first-occurrence order, and duplicate bigrams do not affect the score.
    initial_state = _struct(size=lit(0), common=lit(0), dice=lit(0.0), last=lit(""))
    return aggregate(array_distinct(span), initial_state, extend_prefix, to_window)


def _declares_license(text: Column, passage: Column) -> Column:
    """Check that a licence name follows "under" or stands alone, to exclude passing mentions."""
    name_pattern = replace(passage, lit(" "), lit(f"{_SEPARATOR}+"))
    declaration_pattern = format_string(
        f"{_UNDER_PREFIX}%1$s|{_SENTENCE_START}%1$s{_SENTENCE_END}", name_pattern
    )
    return passage.rlike(r"\bunder\b") | regexp_like(
        _normalize_text(text), declaration_pattern
    )


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Keep the best window per passage. A notice inside a much longer match counts separately."""

    def select_window(selected: Column, window: Column) -> Column:
        def overlaps(other: Column) -> Column:
            end = least(
                window["start"] + window["length"], other["start"] + other["length"]
            )
            overlap_length = end - greatest(window["start"], other["start"])
            return 3 * overlap_length > greatest(window["length"], other["length"])

        return when(exists(selected, overlaps), selected).otherwise(
            concat(selected, array(window))
        )

    return aggregate(sort_array(windows), F.slice(windows, 1, 0), select_window)


def _can_meet_threshold(overlap: Column, template: Column, threshold: float) -> Column:
    """Check whether a window of ``overlap`` template bigrams and no others meets the threshold."""
    return _let(
        overlap, lambda count: _dice_coefficient(count, count, template) >= threshold
    )


def _dice_coefficient(overlap: Column, size: Column, template: Column) -> Column:
    return 2 * overlap / (size + template["size"])


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
