"""Test PII seed detection against Python regexes, and pattern learning from seed contexts.

All addresses and numbers here are synthetic test data.
"""

import random
import re

from pyspark.sql.functions import col

from dewline.llm.personal_data import find_personal_data, mask_spans
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents, with_extra_columns

CARD_NUMBER = "4111 1111 1111 1111"


def collect_spans(docs, **options):
    spans_by_id = collect_by_id(
        find_personal_data(docs, **options).select("doc_id", "spans")
    )
    return {
        doc_id: [tuple(span) for span in spans]
        for doc_id, (spans,) in spans_by_id.items()
    }


def mask_texts(docs, **options):
    return find_personal_data(docs, **options).select(
        "doc_id", mask_spans(col("text"), col("spans"))
    )


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        CARD_NUMBER,
        "4111111111111112",
        "a@b.example",
        "10.0.0.255",
        "0256.",
        "+1 (202) 555-0100",
        "000",
        "25",
        "𝄞",
    ]
    fragments += list("..@@--__  +9a\n")
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(16))) for n in range(2_500)
    }
    expected = {
        doc_id: brute_force.find_pii_spans(text) for doc_id, text in texts.items()
    }
    assert {span[0] for spans in expected.values() for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert collect_spans(make_documents(spark, texts), trust=1.1) == expected


def test_learned_contexts_detect_more_identifiers_with_more_passes(spark):
    seeds = [f"Please call me on +1 202 555 {1000 + n}" for n in range(300)]
    local_numbers = [
        f"Or call me on 555-{2000 + n}\nMy pager is 555-{2000 + n}" for n in range(30)
    ]
    orders = [f"See order number 77{3000 + n}" for n in range(30)] + [
        "See order number +1 202 555 0100"
    ] * 300
    probes = {
        -1: "You can call me on 0171 5550123.",
        -2: "The pager is PG-99812",
        -3: "Your order number 991234",
    }
    docs = make_documents(
        spark, dict(enumerate(seeds + local_numbers + orders)) | probes
    )

    def mask_probes(passes):
        texts = dict(mask_texts(docs, passes=passes).collect())
        return [texts[doc_id] for doc_id in probes]

    assert mask_probes(1) == [
        "You can call me on [IDENTIFIER].",
        probes[-2],
        probes[-3],
    ]
    assert mask_probes(3) == [
        "You can call me on [IDENTIFIER].",
        "The pager is [IDENTIFIER]",
        probes[-3],
    ]


def test_learned_seed_shapes_detect_adjacent_numbers(spark):
    texts = {n: f"+1 (202) 555-01{n}, 10.0.0.{n}" for n in range(10, 40)}
    texts[0] = "+1 (202) 555-0199 10.0.0.99 since 2026-03-08"
    assert (
        dict(mask_texts(make_documents(spark, texts)).collect())[0]
        == "[IDENTIFIER] [IP] since 2026-03-08"
    )


def test_masking_handles_edge_cases_and_empty_input(spark):
    bom = "\N{BYTE ORDER MARK}"
    cases = [
        (1, None, None),
        (2, "", ""),
        (
            None,
            f"{bom}𝄞 a@b.example{bom}, {CARD_NUMBER}",
            f"{bom}𝄞 [EMAIL]{bom}, [CARD]",
        ),
        (None, "version 1.2.3.456", "version 1.2.3.456"),
        *[(3, "10.0.0.1@b.example!", "[EMAIL]!")] * 2,
        (3, "10.0.0.1+1 202 555 0100", "[IP][PHONE]"),
    ]
    docs = with_extra_columns(
        make_documents(spark, (case[:2] for case in cases)),
        "spans",
        "row",
        "own",
        "found",
        "start",
    )
    assert_same_rows(mask_texts(docs), [(doc_id, text) for doc_id, _, text in cases])
    result = find_personal_data(docs.limit(0))
    assert sorted(result.columns) == sorted(docs.columns) and result.collect() == []


def test_masks_long_runs_and_many_matches_without_python_udfs(spark):
    texts = {
        1: "a" * 300_000 + " 1",
        2: "1 " * 150_000,
        3: "7" * 300_000,
        4: "a@b" + ".c" * 100_000,
    }
    texts[5] = "from 10.0.0.1 é " * 20_000
    result = mask_texts(make_documents(spark, texts), trust=1.1)
    assert_same_rows(
        result, (texts | {4: "[EMAIL]", 5: "from [IP] é " * 20_000}).items()
    )
    assert not re.search(
        "Python|Pandas|InArrow", result._jdf.queryExecution().executedPlan().toString()
    )
