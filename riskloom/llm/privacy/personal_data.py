"""PII detection by weak supervision, and PII masking. Both passes over the texts are plain projections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.core.frames import text_or_empty, with_struct_fields
from riskloom.llm.privacy.candidates import candidate_spans
from riskloom.llm.privacy.expressions import let, prefix_scan
from riskloom.llm.privacy.label_model import SpanModel, fit_span_model


def fit_personal_data_model(docs: DataFrame) -> SpanModel:
    """Fit labeler reliabilities and a span classifier on all candidate spans in the documents."""
    return fit_span_model(docs.select(F.explode(_distinct_candidates()).alias("span")))


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.6
) -> DataFrame:
    """Add `personal_spans`, an array of `start`, `end`, `kind`, `base` and `probability`, ordered by start.

    Offsets are in code points and `end` is exclusive. Base spans (well-formed emails, IP addresses, card and phone
    numbers) are always returned. Other candidates are included if they score at least `min_probability` and are
    not contained in another returned span. If `model` is omitted, one is fitted on `docs`.

    Null and empty texts have no spans. Document ids are ignored, and rows are not deduplicated before fitting.
    """
    spans = _detect_personal_spans(
        model or fit_personal_data_model(docs), min_probability
    )
    return with_struct_fields(docs, F.struct(spans.alias("personal_spans")))


def mask_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.6
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a mask for its kind, e.g. `<EMAIL>`.

    Overlapping spans are merged into one mask with the first span's kind. Null texts and texts without spans
    are unchanged.
    """
    spans = _detect_personal_spans(
        model or fit_personal_data_model(docs), min_probability
    )
    text = F.col("text").cast("string")
    masked = let(
        spans,
        lambda detected: F.when(
            F.size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return with_struct_fields(docs, F.struct(masked.alias("text")))


def _distinct_candidates() -> Column:
    """Return candidates sorted by start, longest first, and deduplicated on offsets and kind, preferring base spans."""

    def dedup_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("end"),
            span["kind"].alias("kind"),
        )

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            dedup_key(span).alias("place"),
            (~span["base"]).alias("loose"),
            span.alias("span"),
        )

    def deduplicate(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: F.when(
                i > 0, dedup_key(spans[i - 1]) != dedup_key(span)
            ).otherwise(True),
        )

    return let(
        F.sort_array(F.transform(candidate_spans(text_or_empty()), with_sort_key))[
            "span"
        ],
        deduplicate,
    )


def _detect_personal_spans(model: SpanModel, min_probability: float) -> Column:
    def score_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "kind", "base")]
        return F.struct(*fields, model.probability(span).alias("probability"))

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["base"] | (s["end"] > max_ends[i])
            ),
        )

    scored = F.transform(_distinct_candidates(), score_span)
    return let(
        F.filter(
            scored, lambda span: span["base"] | (span["probability"] >= min_probability)
        ),
        drop_nested_spans,
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans with masks. Uses a character array because a substring's cost is linear in its offset."""

    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            positions = F.sequence(start, end - 1)
            return F.when(
                start < end,
                F.concat_ws("", F.transform(positions, lambda i: characters[i])),
            )

        def build_segment(span: Column, i: Column) -> Column:
            mask = F.format_string("<%S>", span["kind"])
            return F.when(
                span["start"] >= max_ends[i],
                F.concat_ws("", slice_text(max_ends[i], span["start"]), mask),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.size(characters)),
        )

    return let(
        F.split(text, ""),
        lambda characters: let(
            _running_max_ends(spans),
            lambda max_ends: build_masked_text(characters, max_ends),
        ),
    )
