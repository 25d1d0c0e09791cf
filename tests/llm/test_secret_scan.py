import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfold.llm import queries, trigrams
from starfold.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretRule, find_secrets
from tests.llm.corpus import make_dataframe, edge_case_rows, read_rows, collect_results
from tests.support import assert_same_rows, get_executed_plan

# All credentials in this file are synthetic test data.
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text):
    term_matches = (
        t in text.lower() if isinstance(t, str) else matches_query(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_spans_match_full_scan(spark):
    rng = random.Random(0)
    fragments = [
        *" =:'\"\n😀İ",
        " = ",
        "PassWord",
        "token",
        "toKen=",
        "ſecret",
        "api_key:",
        "secret=",
    ]
    fragments += ["AKIA", "akia", "0123456", "ABCDEFG", "deadbeef"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(1500)]
    texts += ["x" * offset + "AKIA" + "Z" * 14 for offset in range(1018, 1027)]
    texts += ["token=secret: abcdefghijklmnop", "é 0123456789abcdef" * 20_000]
    rows = [*enumerate(texts), *edge_case_rows("apikey = 'abcdefghijkl'")]
    scanned_df = find_secrets(make_dataframe(spark, rows), BASE_RULES)
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert_same_rows(collect_results(scanned_df, "doc_id", "secrets"), expected)
    assert not re.search(
        "Python|Pandas|InArrow", get_executed_plan(scanned_df.select("secrets"))
    )


def test_prebuilt_index_supports_any_rule_and_selects_candidates(spark):
    secrets = {
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-0000-zzzzzzzz",
        "stripe": "sk_live_" + "z" * 16,
        "google": "AIza" + "z" * 35,
        "jwt": "eyJzz.eyJzz.zz",
        "url_password": "://someone:hunter2@",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ",
        "hex": "0" * 16,
    }
    docs = make_dataframe(spark, enumerate(secrets.values()))
    index = trigrams.build_index(docs)
    actual = collect_results(find_secrets(docs, index=index), "text", "secrets")
    assert_same_rows(
        actual, [(text, [(kind, 0, len(text))]) for kind, text in secrets.items()]
    )
    full_scan_matches_df = find_secrets(docs, index=index.limit(0)).where(
        "size(secrets) > 0"
    )
    assert collect_results(full_scan_matches_df, "text") == [(secrets["hex"],)]


def test_rules_without_required_trigrams_fall_back_to_full_scan(spark):
    for pattern in ("[0-9a-f]{16,}", "ab", "abc|x", "(abc)*d", "a.c", "[^a]bc", "é{3}"):
        assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL
    scanned_df = find_secrets(
        make_dataframe(spark, [(1, "a 12")]), [SecretRule("pin", r"\d\d")]
    )
    assert collect_results(scanned_df, "secrets") == [([("pin", 2, 4)],)]


def test_trigram_queries_are_selective():
    assert trigrams.build_trigram_query("AKIA[A-Z0-9]+") == trigrams.Query(
        True, ("aki", "kia")
    )
    assignment_query = trigrams.build_trigram_query(BASE_RULES[0].pattern)
    assert matches_query(assignment_query, "API_KEY") and not matches_query(
        assignment_query, "pass the key, took a secateur"
    )
    full_scan_kinds = [
        r.kind
        for r in DEFAULT_RULES
        if matches_query(trigrams.build_trigram_query(r.pattern), "")
    ]
    assert full_scan_kinds == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abcd", "[ab]", "[a-d]", "[^a]", ".", r"\d", "é", ""]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "({})+{}", "{}({}){{2,3}}", "(?:{})*{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdBé1 "))
    assert matches_query(trigrams.build_trigram_query(pattern), text)


@pytest.mark.parametrize(
    "rules", [[], [SecretRule("a", "x*")], [SecretRule("a", "x")] * 2]
)
def test_rejects_invalid_rules(spark, rules):
    with pytest.raises(ValueError):
        find_secrets(make_dataframe(spark, []), rules)


def test_secret_spans_match_brute_force_on_sample_documents(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized

    expected = [build_expected_row(*row) for row in read_rows(sample_dir)]
    assert_same_rows(queries.secret_spans(spark, sample_dir), expected)
