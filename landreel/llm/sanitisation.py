"""Information-theoretic sanitisation (based on Sánchez and Batet, 2016).

Redacting an email address is not enough if the surrounding terms only ever co-occur with that
address. An entity ``c`` has information content ``-log p(c)``, and a term ``t`` discloses their
pointwise mutual information (PMI), ``log p(c, t) / (p(c) p(t))``. All probabilities are relative
document frequencies over the whole corpus. A term that reaches the disclosure threshold is
generalised to its stem, or removed if the stem also reaches the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_union,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from landreel.functions.text import with_columns_evaluated_once
from landreel.llm.columns import (
    digest,
    bind_once,
    restore_columns,
    set_aside,
    text_or_empty,
    with_binary_search,
)
from landreel.llm.entities import BASE_KINDS, find_pii_spans
from landreel.llm.spans import gaps, find_match_spans, sort_spans, placeholder, redacted
from landreel.operators.joins import lookup_join
from landreel.runtime import staged

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPAN_KINDS = (*BASE_KINDS, "number", "generalised", "removed")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine whether a term discloses an entity.

    The term must disclose at least the fraction ``max_disclosure`` of the entity's information content
    and co-occur with it, at any distance, in at least ``min_texts`` distinct texts. With ``min_texts=1``,
    a surname that only appears next to an address is also redacted; higher values preserve rare words
    that co-occur by chance. A term's stem is its first ``stem_length`` characters.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    stem_length: int = 3

    def stem(self, term: Column) -> Column:
        """Return the generalised form of a term, e.g. ``sin*``."""
        return concat(substring(term, 1, self.stem_length), lit("*"))

    def forms(self, terms: Column) -> Column:
        """Return the distinct lowercased terms of an array together with their stems."""
        lowercase_terms = transform(array_distinct(terms), lambda term: lower(term))
        return bind_once(
            lowercase_terms,
            lambda bound_terms: array_union(
                bound_terms, transform(bound_terms, self.stem)
            ),
        )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    text_column: str = "text"
) -> DataFrame:
    """Add each text's ``spans`` (``kind``, ``start``, ``end``) and the ``sanitised`` text.

    Entities are replaced with placeholders such as ``[EMAIL]``. A term that discloses an entity in its
    document is ``generalised`` or ``removed`` throughout that document. Documents without entities are
    unchanged. Null and empty texts produce no spans and an empty string. Duplicate rows count as separate
    documents, and identical texts produce identical results. Only the text column is read.
    """
    texts = set_aside(docs, ["spans", "sanitised"], text=text_or_empty(text_column))
    texts = texts.withColumn("text_key", digest(col("text")))
    # Each collected set is bounded by the number of terms and stems in its document.
    risky_forms = (
        _find_disclosures(texts, policy)
        .groupBy("text_key")
        .agg(collect_set("form").alias("revealing"))
    )
    texts_with_entities = _with_entities(
        lookup_join(texts, risky_forms, "text_key", "left")
    )

    text = col("text")
    entities = col("entities")
    spans = col("found")
    term_spans = with_binary_search(
        col("revealing"),
        lambda is_risky: _find_risky_term_spans(text, entities, is_risky, policy),
    )
    all_spans = when(col("revealing").isNull(), entities).otherwise(
        sort_spans(concat(entities, term_spans), SPAN_KINDS)
    )

    def get_replacement(span: Column) -> Column:
        return when(span.kind == "generalised", policy.stem(span.value)).otherwise(
            placeholder(span)
        )

    def drop_span_value(span: Column) -> Column:
        return struct(*[span[field].alias(field) for field in ("kind", "start", "end")])

    texts_with_spans = with_columns_evaluated_once(texts_with_entities, found=all_spans)
    return restore_columns(
        texts_with_spans,
        spans=transform(spans, drop_span_value),
        sanitised=redacted(text, spans, get_replacement),
    )


def _with_entities(texts: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(texts, entities=find_pii_spans(col("text")))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def _hash_term_forms(terms: Column, policy: DisclosurePolicy) -> Column:
    return transform(policy.forms(terms), lambda form: xxhash64(form))


def _find_disclosures(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return rows of ``text_key`` and a hashed term ``form`` that discloses an entity in that text.

    Entities and forms are hashed so that the tables staged in shared storage contain no plaintext PII.
    """
    information_content = log(lit(float(texts.count())) / col("with_entity"))

    def is_disclosure(cooccurrence_count: Column) -> Column:
        pmi = information_content + log(cooccurrence_count / col("with_form"))
        return (pmi > 0) & (pmi >= policy.max_disclosure * information_content)

    pii_texts = staged(_get_texts_with_entities(texts, policy))
    forms = pii_texts.select(
        "text_key", explode(concat("forms", "attached")).alias("form")
    )
    form_frequencies = lookup_join(
        forms, _compute_document_frequencies(texts, pii_texts, policy), "form"
    )
    # The smaller document frequency bounds a pair's co-occurrence count, so prune on that bound before counting.
    candidates = staged(
        lookup_join(
            form_frequencies, _get_entity_mentions(pii_texts, policy), "text_key"
        ).filter(is_disclosure(least("with_entity", "with_form")))
    )
    risky_pairs = (
        candidates.groupBy("entity", "with_entity", "form", "with_form")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        .filter((col("texts") >= policy.min_texts) & is_disclosure(col("with_both")))
    )
    return lookup_join(
        candidates,
        risky_pairs.select("entity", "form"),
        ["entity", "form"],
        "left_semi",
    )


def _get_texts_with_entities(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per distinct text containing an entity, with its row count (``copies``), hashed ``entities``
    and ``forms``, and the extra forms of terms directly ``attached`` to an entity, as in ``host10.0.0.1``.
    """
    pii_texts = _with_entities(texts).filter("size(entities) > 0")
    distinct_texts = pii_texts.groupBy("text_key", "text", "entities").agg(
        count("*").alias("copies")
    )
    text, entities = col("text"), col("entities")
    gap_terms = flatten(
        transform(gaps(text, entities), lambda gap: _extract_terms(gap.text))
    )
    tokenised_texts = with_columns_evaluated_once(
        distinct_texts,
        forms=_hash_term_forms(_extract_terms(text), policy),
        between=_hash_term_forms(gap_terms, policy),
    )
    entity_hashes = array_distinct(
        transform(entities, lambda span: xxhash64(span.kind, span.value))
    )
    attached_forms = array_except("between", "forms")
    return tokenised_texts.select(
        "text_key",
        "copies",
        "forms",
        attached_forms.alias("attached"),
        entity_hashes.alias("entities"),
    )


def _compute_document_frequencies(
    texts: DataFrame, pii_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each hashed ``form`` with its document frequency (``with_form``)."""
    corpus_forms = texts.select(
        explode(policy.forms(_extract_terms(col("text"))))
    ).selectExpr("xxhash64(col)", "1L")
    all_forms = corpus_forms.union(
        pii_texts.select(explode("attached"), "copies")
    ).toDF("form", "copies")
    return all_forms.groupBy("form").agg(F.sum("copies").alias("with_form"))


def _get_entity_mentions(pii_texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return rows of ``text_key``, ``copies``, ``entity`` and the entity's document frequency (``with_entity``).

    Entities that occur in exactly the same texts are disclosed by the same forms, so they are deduplicated
    to one representative. A list of addresses that occur nowhere else is therefore evaluated only once.
    """
    mentions = pii_texts.select(
        "text_key", "copies", explode("entities").alias("entity")
    )
    # Use a 128-bit fingerprint because an entity's full set of texts may not fit in a row.
    text_set_fingerprint = struct(
        *[
            bit_xor(xxhash64(lit(salt), "text_key")).alias(salt)
            for salt in ("low", "high")
        ]
    )
    representatives = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("texts"),
            text_set_fingerprint.alias("text_set"),
        )
        .filter(col("texts") >= policy.min_texts)
        .groupBy("text_set", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup_join(mentions, representatives.drop("text_set"), "entity")


def _find_risky_term_spans(
    text: Column,
    entities: Column,
    is_risky: Callable[[Column], Column],
    policy: DisclosurePolicy,
) -> Column:
    """Return the spans of terms outside ``entities`` whose hashed form or stem satisfies ``is_risky``."""

    def is_risky_form(form: Column) -> Column:
        return is_risky(xxhash64(form))

    def find_spans_in_gap(gap: Column) -> Column:
        def classify_term(term: Column) -> Column:
            form = lower(term.value)
            return struct(
                (gap.start + term.start).alias("start"),
                (gap.start + term.end).alias("end"),
                term.value.alias("value"),
                when(is_risky_form(policy.stem(form)), "removed")
                .when(is_risky_form(form), "generalised")
                .alias("kind"),
            )

        return F.filter(
            transform(find_match_spans(gap.text, TERM_PATTERN), classify_term),
            lambda span: span.kind.isNotNull(),
        )

    return flatten(transform(gaps(text, entities), find_spans_in_gap))
