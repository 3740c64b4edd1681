"""Small input tables filled with malformed and edge-case values.

All data is synthetic: the malformed text, invalid codes and truncated files are intentional.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from docketry.sources.tables import SOURCE_COLUMNS
from tests.support import (
    CHAMBERS,
    PRIVATE_CHAMBER,
    PUBLIC_CHAMBER,
    make_chamber,
    make_decision,
    to_wrapped_epoch,
)

_LONG_CLASS = "EMBARGOS DE DECLARAÇÃO NOS " * 30

_EDGE_CASE_VALUES = {
    "coddoc": [
        None,
        "",
        " 12 ",
        "+7",
        "-0",
        "1.0",
        "1e3",
        "NA",
        "9" * 20,
        "\t5\n",
        "\u00a05",
        "\x015",
    ],
    "numproccnj": [
        None,
        "",
        " ",
        "SIGILO",
        "0000001-45.2020.8.99.0001\n",
        "\u00a00000002-30.2020.8.99.0001 ",
        "0000003-00.1899.8.99.0001",
        "0000004-00.0000.8.99.0001",
        "0000005-00.2999.8.99.0001",
    ],
    "numantigo": [None, "0", "000.0", "NA", "s\\n", "1.2", "12", "012", "7", "8"],
    "classe": [
        None,
        "",
        "  ",
        "\tAPELAÇÃO",
        "  apelac\u0327a\u0303o   cível\u00a0",
        "APELAÇÃO / REMESSA NECESSÁRIA",
        "\xa0APELAC\u0327A\u0303O\u2003",
        "HABEAS\xa0CORPUS",
        "APELCAO",
        "PAELACAO",
        "AGRAVO DE INSTRUMENTO - CÍVEL",
        "AGRAVO\nDE\r\nINSTRUMENTO",
        "Reexame Necessário",
        'RECLAMAÇÃO "EX OFFICIO", 2',
        "A",
        "HC",
        _LONG_CLASS,
        _LONG_CLASS.replace("NOS", "NO", 1) + "X",
    ],
    "descrtipdoc": [
        None,
        "",
        " acórdão ",
        "Acórdão\t",
        "Decisão  monocrática",
        "DECISAO MONOCRATICA",
    ],
    "codorgjulg": [None, "", "1"],
    "nomeorgjulg": [
        None,
        "",
        "\u2003",
        f"{PUBLIC_CHAMBER} (ANTIGA 4ª CÂMA",
        f"{PUBLIC_CHAMBER} (ANTIGA 04ª CÂMARA CÍVEL)",
        f"{PUBLIC_CHAMBER}\u00a0(ANTIGA 6ª CÂMARA CÍVEL)",
        f"{PRIVATE_CHAMBER} (ANTIGA 9",
        f"{PRIVATE_CHAMBER}(ANTIGA 9ª",
        "1ª  câmara de\tdireito público",
        "1ª CÂMARA DE DIRETO PÚBLICO",
        "1° CÂMARA DE DIREITO PÚBLICO",
        "99ª CÂMARA DE DIREITO PRIVADO (ANTIGA 1ª",
        f"\xa0{PUBLIC_CHAMBER}\xa0(",
        "99ª CÂMARA CÍVEL",
        "5ª CÂMARA CÍVEL",
        "6ª CÂMARA CÍVEL",
        "1ª CÂMARA DE DIREITO EMPRESARIAL",
        "SEÇÃO DE DIREITO PÚBLICO",
        "TURMA A",
        "TURMA C",
    ],
    "codmagrel": [None, "", "007", " 8", "NA", "2147483648", "-3"],
    "dthrmov": [
        None,
        "",
        "sem data",
        "/Date(0)/",
        "/Date(-0)/",
        "/Date(-62135589600000)/",
        "/Date(-99999999999999999999999)/",
        "/Date(99999999999999999999999)/",
        "/Date(9223372036854775807)/",
        "/Date(1737428400000000)/",
        "/Date(253402300799999)/",
        "/Date(1737428399999-0300)/",
        "2025-01-21",
        "1738378799999",
    ],
    "dthrpubl": [None, ""],
}

_EDGE_CASE_CHAMBERS = [
    *CHAMBERS,
    CHAMBERS[0],
    make_chamber(f" {PRIVATE_CHAMBER.lower()}\u00a0", None, "s/n", "5ª câmara cível"),
    make_chamber(
        "CÂMARA DE DIREITO PRIVADO UNIFICADA", " privado ", " 4 ", PRIVATE_CHAMBER
    ),
    make_chamber("3ª CÂMARA DE DIREITO PÚBLICO", "público", None, "5ª CÂMARA CÍVEL"),
    make_chamber(None, "PRIVADO", "6", "6ª CÂMARA CÍVEL"),
    make_chamber("TURMA B", " ", None, "TURMA A"),
    make_chamber("TURMA A", None, None, "TURMA B"),
    make_chamber("TURMA A", None, None, "TURMA C"),
]


def _generate_record(rng: random.Random, _id: str, edge_case_rate: float) -> dict:
    event_time = datetime(2022, 1, 1) + timedelta(
        days=rng.randrange(1400), hours=rng.randrange(24)
    )
    # 02:30 on this date falls in a DST gap in the test session's time zone.
    ingested_at = rng.choice(
        [
            datetime(2024, 10, 6, 2, 30),
            event_time + timedelta(days=rng.choice([0, 8, 91])),
        ]
    )
    record = make_decision(
        _id,
        numproccnj=f"{rng.choice([1, 1, rng.randrange(60)]):07}-45.2020.8.99.0001",
        numantigo=rng.choice(["", "", "", str(rng.randrange(300))]),
        classe=rng.choice(
            ["APELAÇÃO", "AGRAVO DE INSTRUMENTO", "AGRAVO INTERNO", "HABEAS CORPUS"]
        ),
        descrtipdoc=rng.choice(["Acórdão", "Decisão monocrática"]),
        nomeorgjulg=rng.choice(
            [PUBLIC_CHAMBER, PRIVATE_CHAMBER, "4ª CÂMARA CÍVEL", "1ª CÂMARA CRIMINAL"]
        ),
        codmagrel=str(rng.randrange(7, 19)),
        dthrmov=to_wrapped_epoch(
            rng.choice(
                ["2024-03-15T12:00", event_time.isoformat(), event_time.isoformat()]
            )
        ),
        _source_file=f"{ingested_at:%Y-%m}.csv",
        _ingested_at=ingested_at,
    )
    return record | {
        column: rng.choice(values)
        for column, values in _EDGE_CASE_VALUES.items()
        if rng.random() < edge_case_rate
    }


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    ids = [f"{i:04x}" for i in range(count)]
    ids += [
        rng.choice([f" {_id}\u00a0", _id, _id, _id.upper(), f"\t{_id}", "", "  "])
        for _id in ids[::4]
    ]
    records = [_generate_record(rng, _id, rng.choice([0.03, 0.4])) for _id in ids]
    return records + records[::15]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    records, snapshot_rows = _generate_records(rng, 120), []
    for version_no in (0, 2, 3, 7):
        records = [
            _generate_record(rng, r["_id"], 0.3) if rng.random() < 0.15 else r
            for r in records
        ]
        load_metadata = {
            "version_no": version_no,
            "_ingested_at": datetime(2025, 1, 1 + version_no),
        }
        snapshot_rows += [
            record | load_metadata for record in records if rng.random() < 0.85
        ]
    return snapshot_rows


def _to_csv_text(
    records: list[dict], header: list[str], line_terminator: str, quoting: int
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(header)
    writer.writerows(
        [record.get(name.lower()) or "" for name in header] for record in records
    )
    return buffer.getvalue()


def _generate_export_files(rng: random.Random) -> list[dict]:
    standard_header = [name.title() for name in SOURCE_COLUMNS]
    drifted_header = [
        'Extra, "odd".`name`',
        *reversed(standard_header[:-2]),
        "_Source_File",
        " dthrmov",
    ]
    known_chamber_records = [
        record | {"nomeorgjulg": PUBLIC_CHAMBER}
        for record in _generate_records(rng, 40)
    ]
    first_delivery = {
        "a.csv": _to_csv_text(
            _generate_records(rng, 30), standard_header, "\n", csv.QUOTE_MINIMAL
        ),
        "_b c+%41:[ç].csv": _to_csv_text(
            _generate_records(rng, 30), drifted_header, "\r\n", csv.QUOTE_ALL
        ),
        "../up.csv": _to_csv_text([], standard_header, "", csv.QUOTE_MINIMAL),
    }
    last_delivery = {
        "a.csv": _to_csv_text(
            known_chamber_records, standard_header[::-1], "\r\n", csv.QUOTE_MINIMAL
        ).removesuffix("\r\n"),
        "b.csv.gz": _to_csv_text(
            known_chamber_records[:5], standard_header[:3], "\n", csv.QUOTE_MINIMAL
        ),
    }
    renamed_delivery = {
        f"{index}.csv": text for index, text in enumerate(first_delivery.values())
    }
    deliveries = [
        first_delivery,
        renamed_delivery,
        {"only.csv": first_delivery["../up.csv"]},
        first_delivery,
        last_delivery,
    ]
    start = datetime(2024, 10, 6, 2, 30)
    files = [
        (start + timedelta(milliseconds=400 * index), name, text)
        for index, delivery in enumerate(deliveries)
        for name, text in delivery.items()
    ]
    return _make_file_records(files)


def _make_crosswalk_files() -> list[dict]:
    valid_json = json.dumps(
        {"fonte": "x", "camaras": CHAMBERS}, indent=2, ensure_ascii=False
    )
    drifted_json = json.dumps(
        {
            "camaras": [
                {"area": " a ", "Notas": ["é", {"z": 1, "a": None}]},
                {},
                {"n": 12},
            ]
        }
    )
    texts = [
        "",
        valid_json[:50],
        drifted_json,
        '{"camaras": []}',
        '{"camaras": [1]}',
        valid_json,
        valid_json + "}",
        "[]",
        valid_json,
    ]
    return _make_file_records(
        [
            (datetime(2025, 1, day), "chambers.json", text)
            for day, text in enumerate(texts, 1)
        ]
    )


def _make_file_records(files: list[tuple]) -> list[dict]:
    columns = "file_id", "delivered_at", "file_name", "file_text"
    return [
        dict(zip(columns, (100 - index, *file))) for index, file in enumerate(files)
    ]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    extract_overrides = {
        "coddoc": 2**40,
        "codorgjulg": None,
        "codmagrel": -7,
        "nomemagrel": "MADE-UP NAME",
    }
    extract_by_id = {
        record["_id"]: record | extract_overrides
        for record in _generate_records(rng, 700)[450:]
    }
    chamber_versions = {1: _EDGE_CASE_CHAMBERS, 3: CHAMBERS, 5: CHAMBERS[:1]}
    return {
        "raw_decisions": _generate_records(rng, 600),
        "raw_chambers": _EDGE_CASE_CHAMBERS,
        "decision_snapshots": _generate_snapshots(rng),
        "chamber_snapshots": [
            row | {"version_no": version_no}
            for version_no, rows in chamber_versions.items()
            for row in rows
        ],
        "court_extract": list(extract_by_id.values()),
        "export_files": _generate_export_files(rng),
        "crosswalk_files": _make_crosswalk_files(),
    }
