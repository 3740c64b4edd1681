"""Test reports against hand-computed results on small synthetic data, and check query plans."""

from datetime import datetime

import pytest

from docketry.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from docketry.plans import adhoc, audits, bodies, cases, revisions, rules
from tests.support import (
    CHAMBERS,
    make_decision,
    get_physical_plan,
    collect_rows,
    to_wrapped_epoch,
    write_tables,
)

SINGLE_JUDGE_FIELDS = {"descrtipdoc": "Decisão monocrática"}


def make_date_field(day: str) -> dict:
    return {"dthrmov": to_wrapped_epoch(f"{day}T12:00")}


def make_case_number_field(serial: int) -> dict:
    return {"numproccnj": f"{serial:07}-45.2020.8.99.0001"}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, *records):
        data_dir = write_tables(
            tmp_path, raw_decisions=list(records), raw_chambers=CHAMBERS
        )
        return sorted(collect_rows(job(spark, data_dir)))

    return run_report


@pytest.fixture(scope="module")
def versions_dir(tmp_path_factory):
    versions = {
        0: [
            make_decision("stays"),
            make_decision("mended", classe=""),
            make_decision("leaves", dthrmov=""),
        ],
        2: [
            make_decision("stays", classe=" apelação"),
            make_decision("mended", **SINGLE_JUDGE_FIELDS),
        ],
        5: [
            make_decision("stays"),
            make_decision("mended", descrtipdoc="?"),
            make_decision("leaves", dthrmov=""),
        ],
        6: [
            make_decision("stays", **make_date_field("2024-04-01")),
            make_decision("mended", descrtipdoc="?"),
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("versions"),
        decision_snapshots=[
            row | {"version_no": n} for n in versions for row in versions[n]
        ],
        chamber_snapshots=[row | {"version_no": 0} for row in CHAMBERS],
    )


def test_history_interval_closes_on_change_or_deletion_but_not_reformatting(
    spark, versions_dir
):
    assert sorted(
        row[:4] for row in collect_rows(revisions.decision_history(spark, versions_dir))
    ) == [
        ("leaves", 0, 0, False),
        ("leaves", 5, 5, False),
        ("mended", 0, 0, False),
        ("mended", 2, 2, False),
        ("mended", 5, 6, True),
        ("stays", 0, 5, False),
        ("stays", 6, 6, True),
    ]


def test_quarantine_outcomes_track_release_requarantine_and_withdrawal(
    spark, versions_dir
):
    assert sorted(collect_rows(revisions.quarantine_outcomes(spark, versions_dir))) == [
        ("leaves", 0, "DATA_MOVIMENTO_INVALIDA", 2, None, "withdrawn", None),
        ("mended", 0, "CLASSE_VAZIA", 3, 2, "quarantined", "TIPO_DECISAO_DESCONHECIDO"),
    ]


def test_restatement_lists_changed_months_per_version(spark, versions_dir):
    assert sorted(collect_rows(revisions.report_restatement(spark, versions_dir))) == [
        (2, "2024-03", "PUBLICO", 1, 2, 0, 1, 0.0, 50.0),
        (5, "2024-03", "PUBLICO", 2, 1, 1, 0, 50.0, 0.0),
        (6, "2024-03", "PUBLICO", 1, 0, 0, 0, 0.0, None),
        (6, "2024-04", "PUBLICO", 0, 1, 0, 0, None, 0.0),
    ]


def test_compare_versions_pushes_down_version_filter(spark, versions_dir):
    assert "In(version_no, [5,6])" in get_physical_plan(
        revisions.compare_versions(spark, versions_dir)
    )


def test_source_completeness_scans_raw_once_without_broadcast(
    spark, odd_dir, without_broadcasts
):
    plan = get_physical_plan(audits.source_completeness(spark, odd_dir))
    assert (
        sum("FileScan" in line and "coddoc" in line for line in plan.splitlines()) == 1
    )
    assert plan.count("FileScan parquet [_id") == 2


def test_raw_rows_are_prefiltered_when_extract_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    loaded_ids = [f"id-{n}" for n in range(0, 10_000, 20)]
    data_dir = write_tables(
        tmp_path,
        raw_decisions=[make_decision(f" id-{n}") for n in range(10_000)],
        raw_chambers=CHAMBERS,
        court_extract=[{"_id": _id} for _id in [*loaded_ids, "lost"]],
    )
    original_winning_copies = rules.winning_copies
    shuffled_row_counts = []

    def winning_copies_spy(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return original_winning_copies(df, *args, **kwargs)

    monkeypatch.setattr(rules, "winning_copies", winning_copies_spy)
    spark.conf.set(BROADCAST_BYTES_CONFIG_KEY, "8000")
    try:
        statuses = collect_rows(
            audits.source_completeness(spark, data_dir).select("_id", "status")
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONFIG_KEY)
    assert sorted(statuses) == sorted(
        [("lost", "missing"), *((_id, "published") for _id in loaded_ids)]
    )
    assert 500 <= sum(shuffled_row_counts) < 600


def test_change_point_is_month_that_best_separates_rates(report):
    records = [
        make_decision(
            f"{month}-{n}", nomeorgjulg="A", **make_date_field(f"2024-0{month}-10")
        )
        | (SINGLE_JUDGE_FIELDS if n < n_single_judge else {})
        for month, n_single_judge in enumerate([1, 3, 8, 8], start=1)
        for n in range(10)
    ]
    assert report(bodies.rate_change_points, *records, make_decision("alone")) == [
        ("A", "2024-03", 20, 20, 0.2, 0.8, pytest.approx(10 * 0.6**2))
    ]


def test_yearly_report_counts_cases_judges_and_former_names(report):
    assert report(
        adhoc.sql_over_layers,
        make_decision("a"),
        make_decision("b", nomeorgjulg="4ª CÂMARA CÍVEL", codmagrel="8"),
        make_decision("c", numproccnj=" ", codmagrel="NA"),
        make_decision("rejected", classe="", **make_case_number_field(2)),
        make_decision(
            "d", numproccnj=None, codmagrel=None, **make_date_field("2025-01-01")
        ),
    ) == [(2024, "PUBLICO", 3, 1, 2, 1), (2025, "PUBLICO", 1, 0, 0, 0)]


def test_quarantine_worklist_includes_raw_value_source_file_and_triage_counts(report):
    later_load = {"_ingested_at": datetime(2025, 1, 1), "_source_file": "later.csv"}
    assert report(
        adhoc.quarantine_worklist,
        *[make_decision("a", descrtipdoc=" Despacho ")] * 2,
        *[make_decision("\xa0a", **later_load)] * 2,
        make_decision("b", classe=None, numproccnj="SIGILO"),
        make_decision("c", numproccnj="SIGILO"),
        make_decision("d"),
    ) == [
        (
            "a",
            make_case_number_field(1)["numproccnj"],
            "TIPO_DECISAO_DESCONHECIDO",
            " Despacho ",
            "load.csv",
            2,
            1,
        ),
        ("b", "SIGILO", "CLASSE_VAZIA", None, "load.csv", 0, 0),
    ]


def test_panel_review_curve_excludes_censored_decisions_from_risk_set(report):
    dates = [
        ("2025-01-01", "2025-01-11"),
        ("2025-01-01", "2025-01-31"),
        ("2025-12-11", "2026-01-01"),
        ("2025-01-01", "2025-01-01"),
        ("2026-01-01", "2026-01-02"),
    ]
    records = [
        make_decision(
            f"s{n}",
            **make_case_number_field(n),
            **make_date_field(day),
            **SINGLE_JUDGE_FIELDS,
        )
        for n, (day, _) in enumerate(dates)
    ]
    records += [
        make_decision(f"p{n}", **make_case_number_field(n), **make_date_field(day))
        for n, (_, day) in enumerate(dates)
    ]
    assert report(cases.panel_review_curve, *records) == [
        ("PUBLICO", "APELACAO", 10, 4, 1, 0.25),
        ("PUBLICO", "APELACAO", 30, 2, 1, 0.625),
    ]


def test_case_transfers_order_decisions_by_date_then_id(report):
    events = [
        (1, "01", "A"),
        (1, "01", "B"),
        (1, "03", "A"),
        (1, "10", "B"),
        (2, "01", "A"),
    ]
    events += [(2, "02", ""), (2, "05", "A")]
    records = [
        make_decision(
            str(n),
            **make_case_number_field(serial),
            **make_date_field(f"2024-01-{day}"),
            nomeorgjulg=body,
        )
        for n, (serial, day, body) in enumerate(events)
    ]
    assert report(cases.case_transfers, *records) == [
        ("A", "A", 1, 1, 1 / 3, 4.0),
        ("A", "B", 2, 1, 2 / 3, 3.5),
        ("B", "A", 1, 1, 1.0, 2.0),
    ]
