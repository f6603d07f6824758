import random
import re
from itertools import pairwise

import pytest

from matinee.llm import queries
from matinee.llm.license_texts import PHRASES, TEMPLATES
from matinee.llm.licenses import scan_licenses
from tests.helpers import get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


def brute_force(
    text: str | None, templates: dict, phrases: dict, containment: float
) -> tuple:
    words = tokenize_words(text)
    tokenized_phrases = [
        (tokenize_words(phrase), label) for phrase, label in phrases.items()
    ]
    phrase_matches = [
        (start, label)
        for phrase, label in tokenized_phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    template_bigrams = [
        (list(pairwise(tokenize_words(t))), label)
        for t, label in (templates | phrases).items()
    ]
    stride = max(len(bigrams) for bigrams, _ in template_bigrams)
    text_bigrams = list(pairwise(words))
    blocks = [
        set(text_bigrams[start : start + 2 * stride])
        for start in range(0, len(text_bigrams), stride)
    ]
    scores = [
        (len(b.intersection(t)) / len(set(t)), label)
        for t, label in template_bigrams
        for b in blocks
    ]
    matches = [match for match in scores if match[0] >= containment]
    starts = [start for start, _ in phrase_matches]
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        sorted({label for _, label in phrase_matches}),
        sorted({label for _, label in matches}),
        max(matches, default=[0])[0],
    )


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_filters_keep_all_matches_among_near_misses(spark, containment):
    rng = random.Random(0)

    def generate_words(n: int) -> str:
        return " ".join(rng.choices("abcdef", weights=range(1, 7), k=n))

    templates = {generate_words(rng.randint(3, 12)): f"label-{n}" for n in range(25)}
    phrases = {"f f f": "overlapping", "a b": "short"}
    texts = [generate_words(rng.randrange(90)) for _ in range(150)]
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, texts), templates, phrases, containment)
    )
    assert actual == dict(
        enumerate(brute_force(t, templates, phrases, containment) for t in texts)
    )


def test_detects_notices_despite_case_punctuation_and_edits(spark):
    notices = {
        "UNDER the\nMIT-License; cc_by_nc": ["cc-by-nc", "mit"],
        "thunder the mit license": [],
        "under the MİT license, cc by ncé": [],
        "GNU Lesser General Public License": ["lgpl"],
        generate_text(1, 20_000)
        + " Redistribution and use in source and object forms, with or without"
        " modification, are permitted provided that the following conditions are met": [
            "bsd"
        ],
    }
    texts = [*notices, *EDGE_CASE_TEXTS]
    actual = collect_by_id(scan_licenses(make_corpus(spark, texts)))
    assert [actual[n][5] for n in range(len(notices))] == list(notices.values())
    assert actual == {
        n: brute_force(t, TEMPLATES, PHRASES, 0.8) for n, t in enumerate(texts)
    }


def test_blocks_locate_notices_and_are_collected_only_on_request(spark):
    docs_df = make_corpus(spark, ["x x x x x a b c x x", "a b c", None])
    templates = {"a b c": "abc"}
    assert collect_by_id(
        scan_licenses(docs_df, templates, {}, with_blocks=True), "blocks"
    ) == {
        0: ([(4, 9, "abc", 1.0)],),
        1: ([(0, 3, "abc", 1.0)],),
        2: ([],),
    }
    assert "collect_list" not in get_query_plan(scan_licenses(docs_df, templates, {}))


def test_report_matches_brute_force_on_sample(spark, sample, sample_texts):
    rows = {
        id: brute_force(text, TEMPLATES, PHRASES, 0.8)
        for id, text in sample_texts.items()
    }
    expected = {
        id: (*r[:4], ",".join(r[4]), ",".join(r[5]), r[6]) for id, r in rows.items()
    }
    assert any(row[4] != row[5] for row in expected.values())
    assert collect_by_id(queries.detect_licenses(spark, sample)) == expected
