"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

from matinee.llm import queries
from matinee.llm.secret_scan import BASE_RULES, RULES, Rule, scan_secrets
from tests.helpers import rows_of, table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def base_findings(text: str | None) -> list[tuple]:
    text = text or ""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_base_rules_handle_length_boundaries_and_edge_case_texts(
    spark, tmp_path, tiny_limits
):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é API_KEY' : 'abcdef passwd=abcde",
        "token=token: abcdefgh",
        "toKen=abcdefgh ſecret=abcdefgh",
        f"AKIA{'Z' * 15} AKIA{'0' * 30} {'f' * 23}",
        *["secret=" + "0a" * 12] * 20,
    ]
    result = scan_secrets(
        make_corpus(spark, texts), str(tmp_path / "ledger"), ["doc_id"], BASE_RULES
    )
    assert collect_by_id(result.findings) == {
        n: (base_findings(text),) for n, text in enumerate(texts)
    }
    assert result.scanned_pairs == 3 * len({text or "" for text in texts})


def test_each_additional_rule_detects_its_secret_format(spark, tmp_path):
    samples = {
        "private-key": "-----BEGIN TEST PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "google": "AIza" + "x" * 35,
        "stripe": "sk_live_" + "x" * 20,
        "jwt": f"eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9}",
        "bearer": "Bearer " + "x" * 24,
        "url-password": "://someone:xxxx@",
    }
    assert list(samples) == [rule.kind for rule in RULES[len(BASE_RULES) :]]
    docs_df = make_corpus(spark, [f"é {text} " for text in samples.values()])
    actual = collect_by_id(
        scan_secrets(docs_df, str(tmp_path / "ledger"), ["doc_id"]).findings
    )
    assert actual == {
        n: ([(kind, 2, 2 + len(text))],)
        for n, (kind, text) in enumerate(samples.items())
    }


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    secret_text = "token=abcdefg 1234"
    pin_rule = Rule("pin", "[0-9]{4}")
    history = [
        ("a.txt", 1, secret_text),
        ("a.txt", 2, "mended"),
        ("b.txt", 1, secret_text),
    ]

    def run_scan(rows, rules):
        versions_df = table(spark, "path STRING, revision INT, text STRING", rows)
        result = scan_secrets(
            versions_df, str(tmp_path / "ledger"), ["path", "revision"], rules
        )
        return result.scanned_pairs, [
            findings for _, _, findings in rows_of(result.findings)
        ]

    all_findings = [("assign", 0, 13), ("pin", 14, 18)]
    assert run_scan(history, [BASE_RULES[0], pin_rule]) == (
        4,
        [all_findings, [], all_findings],
    )
    history += [("c.txt", 1, secret_text), ("c.txt", 2, "new")]
    assert run_scan(history, [BASE_RULES[0], pin_rule]) == (
        2,
        [all_findings, [], all_findings, all_findings, []],
    )
    assert run_scan(history, [BASE_RULES[0], pin_rule]) == (
        0,
        [all_findings, [], all_findings, all_findings, []],
    )
    assign_only = all_findings[:1]
    assert run_scan(history, [BASE_RULES[0], Rule("pin", "[0-9]{6}")]) == (
        3,
        [assign_only, [], assign_only, assign_only, []],
    )


def test_report_matches_brute_force_on_sample(spark, sample, sample_texts):
    actual = collect_by_id(queries.find_secret_spans(spark, sample))
    assert actual.keys() == sample_texts.keys()
    for id, text in sample_texts.items():
        spans = [f"{kind}:{start}:{end}" for kind, start, end in base_findings(text)]
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[id][:4] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(actual[id][4].split(","))
