"""License notice detection in pure Spark SQL, using a positional inverted index of rare words.

Each template is indexed by the words in its first required phrase with the highest inverse
document frequency (IDF) across templates. Each document word is looked up in the index, and each
posting implies a start position for the phrase. Only positions on which all of a template's
postings agree are verified. The indexed words are required, so the index has no false negatives.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    concat_ws,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feeline.llm.columns import (
    ALPHANUMERIC_WORD,
    let,
    text_of,
    with_struct_fields,
    extract_words,
)
from feeline.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

_INDEXED_WORDS = 2
# The only non-ASCII character that lowercases to an ASCII letter.
_KELVIN_SIGN = "\N{KELVIN SIGN}"

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string, n_postings: int, lead: int, length: int, opening: array<string>,
    phrases: array<string>, weights: array<struct<word: string, weight: double>>>>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    *,
    text_col: str = "text",
    min_score: float = 0.6,
    slack_words: int = 10,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the full text.

    Words are runs of digits, letters and non-ASCII characters, compared in lowercase. The
    template's first required phrase must match exactly at the zero-based word position ``start``.
    The span the template would cover there, extended at the end by ``slack_words``, must contain
    the other required phrases. ``score`` is the IDF-weighted fraction of the template's words found
    in that span and must be at least ``min_score``. Matches also include the ``label`` and the
    ``template`` index, and are sorted by start, then template.

    All rows are preserved and processed independently, without a shuffle. A null text has no words.
    Existing columns with the same names are overwritten.
    """
    index = _TemplateIndex(templates)

    def match_templates(words: Column) -> Column:
        matches = transform(
            index.candidates(words),
            lambda candidate: index.verified(candidate, words, slack_words),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            F.filter(matches, lambda match: match["score"] >= min_score).alias(
                "licenses"
            ),
        )

    replacement_char = lit("\N{REPLACEMENT CHARACTER}")
    lowercase_text = lower(
        replace(text_of(text_col), lit(_KELVIN_SIGN), replacement_char)
    )
    return with_struct_fields(
        docs, let(extract_words(lowercase_text, ALPHANUMERIC_WORD), match_templates)
    )


class _TemplateIndex:
    """Compiled templates and their inverted index, embedded as literals in the query plan."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        doc_freq = Counter(
            word for template in templates for word in set(_tokenize(template.text))
        )
        idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        postings, compiled = defaultdict(list), []
        for template_id, template in enumerate(templates):
            compiled.append(_compile_template(template, idf))
            words_by_idf = sorted(
                enumerate(compiled[-1]["opening"]), key=lambda pair: -idf[pair[1]]
            )
            for offset, word in words_by_idf[:_INDEXED_WORDS]:
                postings[word].append({"template": template_id, "offset": offset})
        self._rare_words = sorted(postings)
        self._postings = from_json(lit(json.dumps(postings)), _POSTINGS_TYPE)
        self._templates = from_json(lit(json.dumps(compiled)), _TEMPLATES_TYPE)

    def candidates(self, words: Column) -> Column:
        """Return the (``start``, ``template``) pairs that match all of the template's postings."""

        def lookup_hits(word: Column, position: Column) -> Column:
            def to_hit(posting: Column) -> Column:
                start = (position - posting["offset"]).alias("start")
                return struct(start, posting["template"].alias("template"))

            return when(
                word.isin(self._rare_words), transform(self._postings[word], to_hit)
            )

        def intersect_postings(sorted_hits: Column) -> Column:
            def matches_all_postings(hit: Column, i: Column) -> Column:
                last = i + self._templates[hit["template"]]["n_postings"] - 1
                return (hit["start"] >= 0) & (hit == get(sorted_hits, last))

            return F.filter(sorted_hits, matches_all_postings)

        hits_per_word = F.filter(
            transform(words, lookup_hits), lambda hits: hits.isNotNull()
        )
        return let(sort_array(flatten(hits_per_word)), intersect_postings)

    def verified(self, candidate: Column, words: Column, slack_words: int) -> Column:
        """The scored match at a candidate place, or null if a mandatory phrase is missing."""
        template = self._templates[candidate["template"]]
        start = candidate["start"]

        def score_span(span: Column) -> Column:
            def add_weight(acc: Column, entry: Column) -> Column:
                is_present = array_contains(span, entry["word"])
                return acc + is_present.cast("int") * entry["weight"]

            padded_text = concat_ws(" ", lit(""), span, lit(""))
            match = struct(
                start.cast("long").alias("start"),
                candidate["template"].alias("template"),
                template["label"].alias("label"),
                F.round(aggregate(template["weights"], lit(0.0), add_weight), 6).alias(
                    "score"
                ),
            )
            return when(
                forall(template["phrases"], lambda p: padded_text.contains(p)), match
            )

        template_start = start - template["lead"]
        span_start = greatest(template_start, lit(0))
        span = F.slice(
            words,
            span_start + 1,
            template_start + template["length"] + slack_words - span_start,
        )
        has_first_phrase = (
            F.slice(words, start + 1, size(template["opening"])) == template["opening"]
        )
        return when(has_first_phrase, let(span, score_span))


def _compile_template(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    words = _tokenize(template.text)
    phrases = [
        _tokenize(phrase) for phrase in re.findall(r"\{([^}]*)\}", template.text)
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"a template of {template.label} needs a mandatory phrase in braces"
        )
    distinct_words = list(dict.fromkeys(words))
    total_idf = sum(idf[word] for word in distinct_words)
    return {
        "label": template.label,
        "n_postings": min(_INDEXED_WORDS, len(phrases[0])),
        "lead": len(_tokenize(template.text.partition("{")[0])),
        "length": len(words),
        "opening": phrases[0],
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases[1:]],
        "weights": [
            {"word": word, "weight": idf[word] / total_idf} for word in distinct_words
        ],
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, text.lower())
