import random
import re
from hashlib import sha256

from starfold.llm import queries
from starfold.llm.personal_data import BootstrapConfig, bootstrap, find_personal_data
from tests.llm.corpus import make_dataframe, edge_case_rows, read_rows, collect_results
from tests.support import assert_same_rows

# All addresses, numbers and names in this file are synthetic test data.


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        d * 2 - 9 * (d > 4) if n % 2 else d for n, d in enumerate(digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def extract_seed_spans(rows):
    return [
        (doc_id, [span[:3] for span in spans if span[0] != "contextual"])
        for doc_id, spans in rows
    ]


def find_contextual_matches(spark, texts, **options):
    scanned_df = find_personal_data(make_dataframe(spark, enumerate(texts)), **options)
    return sorted(
        text[start:end]
        for text, spans in collect_results(scanned_df, "text", "personal_data")
        for kind, start, end, _ in spans
        if kind == "contextual"
    )


def bootstrap_confidences(spark, patterns, seeds):
    edges = [
        (pattern, value) for pattern, values in patterns.items() for value in values
    ]
    edges_df = spark.createDataFrame(edges, "pattern string, value long")
    seeds_df = spark.createDataFrame([(seed,) for seed in seeds], "value long")
    return bootstrap(edges_df, seeds_df)


def test_seed_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [*"..@@ -+_(a😀٣", "1.", "25", "0.0", "007", "+1 (555) "]
    fragments += ["b@c.de", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rows = [
        *enumerate([*texts, "a@b.c_d@e.f", "1.2.3.256.4"]),
        *edge_case_rows("to a@b.cd, 10.0.0.1"),
    ]
    actual = collect_results(
        find_personal_data(make_dataframe(spark, rows)), "doc_id", "personal_data"
    )
    assert_same_rows(
        extract_seed_spans(actual),
        [(doc_id, brute_force(text)) for doc_id, text in rows],
    )


def test_long_repetitive_inputs_do_not_hang_or_match(spark):
    texts = ["a" * 500_000 + "@", "7" * 500_000, "1 " * 250_000]
    texts += ["9" * 9000 + ".1.1.1", "@" * 99_999]
    scanned_df = find_personal_data(make_dataframe(spark, enumerate(texts)))
    assert collect_results(scanned_df, "personal_data") == [([],)] * len(texts)


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(spark):
    local_numbers = [f"555-010{n}" for n in range(9)]
    texts = [f"Call me on +1 202 555 {1000 + n}" for n in range(90)]
    texts += [
        f"{context} {number}."
        for number in local_numbers
        for context in ("call me on", "My pager:")
    ]
    texts += ["my pager PX-99812", "PX-99812"]
    texts += ["order 2024-0001", "order 2024-0002", "order 4-00003"] + [
        "order a@b.cd"
    ] * 50
    assert find_contextual_matches(
        spark, texts, trust=BootstrapConfig(max_turns=1)
    ) == sorted(local_numbers * 2)
    assert find_contextual_matches(spark, texts) == sorted(
        [*local_numbers, "PX-99812"] * 2
    )


def test_confidence_propagates_along_chain_until_below_threshold(spark):
    # Each pattern is accepted only after the previous pattern has discovered its value.
    seeds, chain = range(5), range(100, 105)
    patterns = {f"step {value} _": [*seeds, value - 1, value] for value in chain[1:]}
    patterns |= {
        "first _": [*seeds, chain[0]],
        "too loose _": [*seeds, chain[-1], 200, 201],
    }
    expected = dict.fromkeys(seeds, 1.0) | dict.fromkeys(chain, 5 / 6)
    assert_same_rows(bootstrap_confidences(spark, patterns, seeds), expected.items())


def test_confidence_increase_without_new_values_can_promote_pattern(spark):
    # Iteration 2 finds no new values, but scores values 100-102 high enough to accept the last pattern.
    patterns = {f"weak {value} _": [0, 1, 2, 3, 4, value] for value in (100, 101, 102)}
    patterns["strong _"] = range(56)
    patterns["raising _"] = [*range(20, 56), 100, 101, 102]
    patterns["last _"] = [100, 101, 102, 40, 41, 42, 200]
    expected = dict.fromkeys(range(40), 1.0)
    for _ in range(500):
        for values in patterns.values():
            scores = [expected[value] for value in values if value in expected]
            if (
                len(scores) >= 3
                and (confidence := sum(scores) / (len(values) + 1)) >= 0.7
            ):
                expected |= {
                    value: max(confidence, expected.get(value, 0)) for value in values
                }
    assert 200 in expected
    assert_same_rows(
        bootstrap_confidences(spark, patterns, range(40)), expected.items()
    )


def test_known_values_are_used_as_seeds(spark):
    badges = [f"EMP-{n:04}" for n in range(10)]
    known_df = spark.createDataFrame(
        [(badge,) for badge in [*badges[:9], None]], "value string"
    )
    assert (
        find_contextual_matches(
            spark, [f"staff badge {badge}" for badge in badges], known=known_df
        )
        == badges
    )


def test_personal_data_spans_match_brute_force_on_sample_documents(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest()

    expected = [build_expected_row(*row) for row in read_rows(sample_dir)]
    assert_same_rows(
        queries.personal_data_spans(spark, sample_dir).drop("spans"), expected
    )
