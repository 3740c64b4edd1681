"""Test the cleaning rules on individual records. The malformed values are synthetic."""

from datetime import date, datetime

import pytest

from docketry.plans import bodies, judges, reports, rules
from tests.support import (
    CHAMBERS,
    PUBLIC_CHAMBER,
    collect_row_counts,
    make_chamber,
    make_decision,
    frame,
    get_physical_plan,
)

NORMALIZED_PUBLIC_CHAMBER = "1ª CAMARA DE DIREITO PUBLICO"
VALID = {"reject_reason": None}

EDGE_CASES = [
    (
        {"coddoc": "n/a", "codmagrel": "NA"},
        {"doc_code": None, "judge_code": None, **VALID},
    ),
    (
        {"classe": "  apelação   cível "},
        {"case_class": "APELACAO CIVEL", "class_group": "APELACAO"},
    ),
    ({"classe": "APELACAO / REMESSA NECESSARIA"}, {"class_group": "APELACAO"}),
    ({"classe": "Agravo de Instrumento"}, {"class_group": "AGRAVO DE INSTRUMENTO"}),
    ({"classe": "AGRAVO DE INSTRUMENTO - CÍVEL"}, {"class_group": "OUTROS AGRAVOS"}),
    ({"classe": "REEXAME NECESSÁRIO"}, {"class_group": "REMESSA NECESSARIA"}),
    (
        {"classe": "\tAPELAÇÃO"},
        {"case_class": " APELACAO", "class_group": "OUTRAS CLASSES"},
    ),
    (
        {"classe": "  "},
        {"class_group": "OUTRAS CLASSES", "reject_reason": "CLASSE_VAZIA"},
    ),
    ({"descrtipdoc": " acórdão "}, {"decision_type": "ACORDAO"}),
    (
        {"descrtipdoc": "Decisão  monocrática"},
        {"reject_reason": "TIPO_DECISAO_DESCONHECIDO"},
    ),
    ({"dthrmov": "2025-01-21"}, {"decision_date": date(1969, 12, 31), **VALID}),
    (
        {"dthrmov": "/Date(0)/"},
        {"decision_date": None, "reject_reason": "DATA_MOVIMENTO_INVALIDA"},
    ),
    ({"dthrmov": "", "classe": ""}, {"reject_reason": "DATA_MOVIMENTO_INVALIDA"}),
    (
        {"nomeorgjulg": f"{PUBLIC_CHAMBER} (ANTIGA 6ª CÂMA"},
        {"body": NORMALIZED_PUBLIC_CHAMBER, "from_legacy_name": False},
    ),
    (
        {"nomeorgjulg": "4ª CÂMARA CÍVEL"},
        {
            "body": NORMALIZED_PUBLIC_CHAMBER,
            "area": "PUBLICO",
            "from_legacy_name": True,
        },
    ),
    (
        {"nomeorgjulg": "99ª CÂMARA DE DIREITO PRIVADO"},
        {"area": "PRIVADO", "reject_reason": "CAMARA_FORA_DO_DEPARA"},
    ),
    ({"nomeorgjulg": "99ª CÂMARA CÍVEL"}, {"area": "OUTROS", **VALID}),
    ({"nomeorgjulg": "SEÇÃO DE DIREITO PÚBLICO"}, {"area": "PUBLICO", **VALID}),
    ({"nomeorgjulg": "TURMA CRIMINAL E DE DIREITO PÚBLICO"}, {"area": "CRIMINAL"}),
    ({"nomeorgjulg": ""}, {"body": "", "area": "OUTROS", **VALID}),
    ({"nomeorgjulg": None}, {"body": None, "from_legacy_name": False, **VALID}),
]


def transform_and_index_by_id(spark, records, chambers=CHAMBERS):
    crosswalk_df = rules.build_crosswalk(frame(spark, "raw_chambers", chambers))
    rows = (
        rules.treat(frame(spark, "raw_decisions", records), crosswalk_df)
        .toArrow()
        .to_pylist()
    )
    by_id = {row["decision_id"]: row for row in rows}
    assert len(by_id) == len(rows)
    return by_id


@pytest.fixture(scope="module")
def edge_rows(spark):
    return transform_and_index_by_id(
        spark, [make_decision(str(i), **case[0]) for i, case in enumerate(EDGE_CASES)]
    )


@pytest.mark.parametrize(
    "index", range(len(EDGE_CASES)), ids=[str(case[0]) for case in EDGE_CASES]
)
def test_cleaning_rules_handle_edge_cases(edge_rows, index):
    expected = EDGE_CASES[index][1]
    assert {name: edge_rows[str(index)][name] for name in expected} == expected


def test_dedup_keeps_invalid_first_record_over_later_correction(spark):
    invalid_record = make_decision(" a ", dthrmov="", _ingested_at=datetime(2024, 1, 1))
    by_id = transform_and_index_by_id(spark, [make_decision("a"), invalid_record])
    assert by_id["a"]["reject_reason"] == "DATA_MOVIMENTO_INVALIDA"


def test_dedup_breaks_same_load_ties_lexicographically_with_nulls_last(spark):
    duplicates = [
        make_decision("a", coddoc=code, codmagrel=str(i))
        for i, code in enumerate([None, "2", "10"])
    ]
    deduped_row = transform_and_index_by_id(spark, duplicates)["a"]
    assert (deduped_row["doc_code"], deduped_row["judge_code"]) == (10, 2)


def test_duplicate_crosswalk_names_do_not_cause_join_fanout(spark):
    conflicting_chamber = make_chamber(
        "0ª CÂMARA DE DIREITO PRIVADO", "PRIVADO", "9", "4ª câmara cível"
    )
    by_id = transform_and_index_by_id(
        spark,
        [make_decision("a", nomeorgjulg="4ª CÂMARA CÍVEL")],
        [*CHAMBERS * 2, conflicting_chamber],
    )
    assert by_id["a"]["body"] == "0ª CAMARA DE DIREITO PRIVADO"


def test_memoized_normalization_does_not_change_results(spark, odd_dir):
    raw_df = spark.read.parquet(f"{odd_dir}/raw_decisions.parquet")
    expected_df = rules.clean(raw_df)
    for source_df in (raw_df, raw_df.filter("classe LIKE 'A%'")):
        assert collect_row_counts(
            rules.clean(raw_df, source_df).select(expected_df.columns)
        ) == collect_row_counts(expected_df)


def test_rate_by_area_shuffles_decisions_once_and_avoids_python_udfs(spark, small_dir):
    plan = get_physical_plan(reports.rate_by_area(spark, small_dir))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert sum("decision_id" in line for line in shuffles) == 1
    assert "row_number(), 1, Partial" in plan
    for unwanted in (
        "Python",
        "SortMergeJoin",
        "NestedLoop",
        "Cartesian",
        "dthrpubl",
        "_file_hash",
    ):
        assert unwanted not in plan


@pytest.mark.parametrize(
    "report", [reports.by_area, reports.by_body, reports.by_class, reports.by_month]
)
def test_reports_are_ordered_by_sort_pos(spark, odd_dir, report):
    positions = [
        row.sort_pos for row in report(rules.read_gold(spark, odd_dir)).collect()
    ]
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    "job", [bodies.class_adjusted_body_rate, judges.judge_rate_outliers]
)
def test_reports_with_group_totals_build_gold_only_once(spark, small_dir, job):
    report_df = job(spark, small_dir)
    report_df.collect()
    executed_plan = get_physical_plan(report_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("row_number(), 1, Final") == 1
