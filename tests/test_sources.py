"""I/O tests for CSV files, worksheets, document folders and archives, and scratch space."""

import csv
import io
import json
import random
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pytest import approx

from tests.builders import collect_by_key, configured
from tests.comparison import assert_same_rows
from wakeledger import Inputs, read_worksheets
from wakeledger.plans import ingest, inventory
from wakeledger.session import run_concurrently
from wakeledger.sources import files, scratch
from wakeledger.sources.archives import write_archives
from wakeledger.sources.csv import csv_writer, read_csv
from wakeledger.sources.documents import write_document_files
from wakeledger.sources.schemas import TABLES

COLUMN_TYPES = {
    "name": "string",
    "share": "double",
    "flag": "boolean",
    "at": "timestamp",
}

# The voyage from ``build_voyage_tables`` as an analyst would enter it, plus one unrelated sheet.
WORKSHEETS = {
    "list": """US Region,Global Region,Fuel,Ship Type,Subtype
        North,South,Heavy oil,Box Ship,"5,000 boxes"
        North,Inner,Heavy oil,Box Ship,"5,000 boxes"
    """,
    "lanes": """US Region,Global Region,AvgOfDistance (nm),AvgPctECA,\
DestManeuv_Distance,OrigManeuv_Distance
        North,South,7179,0.044,2.888,14.75
    """,
    "ships": """Ship Type,Subtype,Engine Category,Engine Type,Installed Propulsion Power (kW),\
Max Speed (kn),Max Draft (m),Capacity (metric tons)
        Box Ship,"5,000 boxes",3,slow,37000,25.1,,120000
    """,
    "abroad": "Global Region,Hotel Time\nSouth,18.2",
    "at home": "Ship Type,Hotel Time\nBox Ship, 34.6",
    "pace": "Ship Type,Transit Speed Ratio\nBox Ship,0.74\nFerry,0.9",
    "loading": "Ship Type,Utilization\nBox Ship,0.65",
    "Auxiliary engines": """Ship Type,Subtype,Transit (kW),Maneuvering (kW),Hotelling (kW),\
Anchorage (kW)
        Box Ship,"5,000 boxes",1390,2470,940,1390
    """,
    "boilers": """Ship Type,Subtype,Transit (kW),Maneuvering (kW),Hotelling (kW),Anchorage (kW)
        Box Ship,"5,000 boxes",0,450,450,450
    """,
    "exhaust": """Engine,Fuel,CO2,NOX,PM10 nonECA,PM10 ECA,PM25 nonECA,PM25 ECA,BSFC,CO,N2O,\
SO2 nonECA,SO2 ECA,HC,VOC,CH4,Soot 0.1
        Main,Heavy oil,607.2,,,,,,,,,,,,0.632,,607.2
        Auxiliary,Heavy oil,607.2,,,,,,,,,,,,0.421,,607.2
        Boiler,Heavy oil,607.2,,,,,,,,,,,,0.105,,607.2
    """,
    "species": "Pollutant,Pollutant Code,Basis,Fraction\nBenzene,071432,VOC,4.739E-03",
    "idling": "Pollutant,Propulsion Engine Load Factor (less than 2%)\nCO2,3",
    "flows": """SourceFlowName,SourceFlowContext,SourceUnit,ConversionFactor,TargetFlowName,\
TargetFlowUUID,TargetFlowContext,TargetUnit
    """,
    "fuels": """SourceFlowName,SourceUnit,MatchCondition,ConversionFactor,TargetRepoName,\
TargetFlowName,TargetUnit,Provider,Bridge,BridgeFlowName,Mapper,LastUpdated
        Heavy oil,kg,=,1,main,"Oil, at depot",kg,Refining,FALSE,,Someone,1/2/2024
    """,
    "notes": "Topic,Remark\nTides,High",
}


def write_csv_file(folder: Path, text: str, name: str = "table") -> str:
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.csv").write_text(text, encoding="utf-8-sig", newline="")
    return f"{folder}/{name}.csv"


def test_reads_csv_exported_from_spreadsheet(spark, tmp_path):
    text = (
        "Share,name,remark,flag,at\r\n"
        '7.24E-09," Port ""A"", quay\n2 ",x,TRUE,2024-03-01 10:00:00.000001\r\n'
        " 34.6,007,,FALSE,2024-03-01T12:00:00+02:00\r\n"
        ",,,,\r\n"
    )
    rows = (
        read_csv(spark, write_csv_file(tmp_path, text), COLUMN_TYPES)
        .toArrow()
        .sort_by("name")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in rows] == [
        (' Port "A", quay\n2 ', 7.24e-9, True, datetime(2024, 3, 1, 10, 0, 0, 1, UTC)),
        ("007", 34.6, False, datetime(2024, 3, 1, 10, tzinfo=UTC)),
        (None, None, None, None),
    ]


@pytest.mark.parametrize("alphabet", ['a\0", ', 'a\0", \n'])
def test_preserves_nul_characters_in_fields(spark, tmp_path, alphabet):
    rng = random.Random(0)
    columns = dict.fromkeys(("id", "middle", "last"), "string")
    fields = ("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(1_000))
    rows = [(str(i), *pair) for i, pair in enumerate(zip(fields, fields))]
    with open(tmp_path / "cells.csv", "w", newline="") as file:
        csv.writer(file).writerows([columns, *rows])
    assert sorted(
        read_csv(spark, f"{tmp_path}/cells.csv", columns).collect()
    ) == sorted(rows)


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("name,share,flag\na,1,TRUE\n", "lacks the columns"),
        ("name,share,flag,at\na,half,TRUE,\n", "cannot read 'half' as double"),
        ("name,share,flag,at\na,1d,TRUE,\n", "cannot read '1d' as double"),
        ("name,share,flag,at\na,NaN,TRUE,\n", "cannot read 'NaN' as double"),
        ("name,share,flag,at\na,1e999,TRUE,\n", "cannot read '1e999' as double"),
        ("name,share,flag,at\na,1,TRUE,12:00\n", "cannot read '12:00' as timestamp"),
        ("name,share,flag,at\na,1,TRUE,,surplus\n", "MALFORMED"),
        ("name,share,flag,at,unwanted\na,1,TRUE,,x,surplus\n", "MALFORMED"),
        ('name,share,flag,at\n"a\nb",1,TRUE,,surplus\n', "MALFORMED"),
        ('name,share,flag,at\n"never closed,1,TRUE,\nb,1,TRUE,\n', "MALFORMED"),
    ],
)
def test_malformed_csv_raises(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, write_csv_file(tmp_path, text), COLUMN_TYPES).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [[], ["\n", "\r\n", "\r", "\n\n"]])
def test_large_file_is_split_across_partitions(spark, tmp_path, line_end, breaks):
    rng = random.Random(0)
    rows = [
        (f"{n}{''.join(rng.choices([*'a\", é', *breaks], k=6))}", n)
        for n in range(3_000)
    ]
    rows.insert(1_500, ("".join(["longer than a block", *breaks]) * 1_000, -1))
    with open(tmp_path / "table.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_STRINGS)
        writer.writerows([("name", "share"), *rows])
    small_block_conf = {"spark.sql.files.maxPartitionBytes": "4k"}
    small_block_conf["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with configured(spark, small_block_conf):
        df = read_csv(
            spark, f"{tmp_path}/table.csv", {"name": "string", "share": "int"}
        )
        actual = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in actual) == sorted(rows)
    assert len({row.task for row in actual}) >= 8


@pytest.mark.parametrize("last_cell", ["one line", "two\nlines"])
def test_only_leading_quote_opens_quoted_field(spark, tmp_path, last_cell):
    lines = [
        'name,depth in "',
        'Pier 40" berth,1',
        'a""b,12"',
        ' "x,y"',
        f'5" pipe,"{last_cell}"',
    ]
    columns = {"name": "string", "depth": "string"}
    headers = {"depth": 'depth in "'}
    df = read_csv(spark, write_csv_file(tmp_path, "\r\n".join(lines)), columns, headers)
    assert sorted(df.collect()) == [
        (' "x', 'y"'),
        ('5" pipe', last_cell),
        ('Pier 40" berth', "1"),
        ('a""b', '12"'),
    ]


@pytest.mark.parametrize("block_bytes", ["300", "5k"])
def test_bare_quotes_and_quoted_line_breaks_across_blocks(spark, tmp_path, block_bytes):
    """Many of these lines would parse as separate records if their block began outside quotes."""
    rng = random.Random(1)

    def make_random_field() -> str:
        if rng.random() < 0.5:
            return "b" + "".join(rng.choices('a" ', k=rng.randrange(5)))
        tokens = ["a", '""', ",", "\n", "\r\n", ',""']
        return '"q' + "".join(rng.choices(tokens, k=rng.choice([0, 2, 5, 9]))) + '"'

    n_rows = 300 if block_bytes == "300" else 3_000
    text = "n,left,right\n" + "".join(
        f"{n},{make_random_field()},{make_random_field()}\n" for n in range(n_rows)
    )
    expected = list(csv.reader(io.StringIO(text, newline="")))[1:]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        columns = dict.fromkeys(["n", "left", "right"], "string")
        df = read_csv(spark, write_csv_file(tmp_path, text), columns)
    assert (
        sorted(map(list, df.collect())) == sorted(expected) and len(expected) == n_rows
    )


def test_unclosed_quote_error_includes_record_number(spark, tmp_path):
    text = 'name,note\na,"fine\nhere"\nb,"swallows the rest\nc,d\n'
    with pytest.raises(
        ValueError, match="table.csv: a quote in record 3 is never closed"
    ):
        read_csv(spark, write_csv_file(tmp_path, text), {"name": "string"})


def test_audit_reports_every_error_with_record_number(spark, tmp_path):
    # These files are intentionally malformed.
    lines = [
        'Pier 40" berth,1,TRUE',
        '"Two\nlines",1d,maybe',
        "",
        "Short,2",
        "Fine, 3,",
        "a,1,,b",
    ]
    write_csv_file(
        tmp_path, "\n".join(["origin,dwell_hours,in_eca", *lines]), "origins"
    )
    write_csv_file(
        tmp_path, 'field_name,field_group,body\na,text,"open\nb,text,c', "templates"
    )
    write_csv_file(
        tmp_path / "ship_types.csv",
        "ship_type,speed_ratio,utilization\nTug,1,1",
        "first",
    )
    write_csv_file(
        tmp_path / "ship_types.csv",
        "ship_type,speed_ratio,utilization\nBarge,1,½",
        "second",
    )
    (tmp_path / "routes.csv").touch()
    errors = ingest.audit_csv_inputs(spark, str(tmp_path)).collect()
    assert {(Path(row.file).stem, *row[2:]) for row in errors} == {
        ("origins", 3, "unreadable_value", "dwell_hours", "1d"),
        ("origins", 3, "unreadable_value", "in_eca", "maybe"),
        ("origins", 4, "ragged_row", None, "Short,2"),
        ("origins", 6, "ragged_row", None, "a,1,,b"),
        ("templates", 2, "unclosed_quote", None, None),
        *(("routes", 1, "missing_column", name, None) for name in TABLES["routes"]),
        ("first", 1, "missing_column", "dest_dwell_hours", None),
        ("second", 1, "missing_column", "dest_dwell_hours", None),
        ("second", 2, "unreadable_value", "utilization", "½"),
    }


def test_skips_blank_lines_outside_quotes(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(b'\nname,note\n\n"a\n\nb",c\n\n')
    assert read_csv(spark, f"{tmp_path}/table.csv", {"name": "string"}).collect() == [
        ("a\n\nb",)
    ]


def test_column_filter_does_not_break_header_validation(spark, tmp_path):
    path = write_csv_file(tmp_path, 'name,note\n"a\nb",c\nd,e\n')
    df = read_csv(spark, path, {"name": "string", "note": "string"})
    assert df.filter("note = 'e'").collect() == [("d", "e")]


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    write_csv_file(tmp_path, 'name,note\n"a\nb",c\n', "first")
    write_csv_file(tmp_path, "note,name\nc,a\n", "second")
    with pytest.raises(Exception, match="other headings"):
        read_csv(spark, str(tmp_path), {"name": "string"}).collect()


def test_run_ids_are_stable_across_loads(spark, tmp_path):
    def load_runs(name: str, *origins: str) -> set:
        lines = [f"North,{origin},Gas,Ferry,Small" for origin in origins]
        write_csv_file(
            tmp_path / name, "\n".join([WORKSHEETS["list"].splitlines()[0], *lines])
        )
        return set(read_worksheets(spark, f"{tmp_path}/{name}").runs.collect())

    first = load_runs("first", "A", "B", "B")
    second = load_runs("second", "C", "B", "B", "B", "A")
    assert first < second and len({row.run_id for row in second}) == 5


def test_tables_round_trip_through_csv(spark, awkward_folder, tmp_path):
    tables, loaded = (
        Inputs.from_folder(spark, f) for f in (awkward_folder, f"{tmp_path}/out")
    )
    for name in ingest.MANUAL_TABLES:
        csv_writer(tables[name]).save(f"{tmp_path}/in/{name}.csv")
    profile = ingest.load_csv_inputs(spark, f"{tmp_path}/in", out=f"{tmp_path}/out")
    for name in ingest.MANUAL_TABLES:
        assert_same_rows(loaded[name], tables[name].replace("", None))

    column_stats = collect_by_key(profile, "table_name", "column_name")
    assert column_stats["origins", "dwell_hours"][2:] == approx((5, 1, 4, None, 49.3))
    assert column_stats["fuel_map", "source_unit"][2:] == (5, 1, 1, 8, None)


def test_worksheets_are_identified_by_headers(spark, tmp_path):
    for name, text in WORKSHEETS.items():
        write_csv_file(
            tmp_path / "in",
            "\n".join(line.lstrip() for line in text.splitlines()),
            name,
        )
    ingest.load_worksheets(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", eca_origins=["Inner", "Far"]
    )

    tables = Inputs.from_folder(spark, f"{tmp_path}/out")
    assert set(tables.origins.collect()) == {
        ("South", 18.2, False),
        ("Inner", None, True),
    }
    assert tables.ship_types.count() == tables.pollutants.count() == 2
    for source in (tables, read_worksheets(spark, f"{tmp_path}/in")):
        run_ids = source.runs.filter("origin = 'South'").select("run_id")
        emissions = inventory.emission_inventory(spark, source)
        masses = collect_by_key(emissions.join(run_ids, "run_id"), "pollutant")
        g_per_tkm = [
            masses[name].mass_kg * 1000 / 1037049624 for name in ("CO2", "Benzene")
        ]
        assert g_per_tkm == approx([4.25347628, 2.02887776e-5])
    assert masses["Soot 0.1"].mass_kg == masses["CO2"].mass_kg


def test_missing_or_duplicate_worksheet_raises(spark, tmp_path):
    for name in ("abroad", "abroad, copy"):
        write_csv_file(tmp_path, WORKSHEETS["abroad"], name)
    sheets = read_worksheets(spark, str(tmp_path))
    with pytest.raises(ValueError, match="but has none"):
        sheets["runs"]
    with pytest.raises(ValueError, match="abroad, copy"):
        sheets["origins"]


def test_documents_round_trip_through_files_and_archives(spark, tmp_path):
    ids = ["plain", "../up", ".hidden", "_hidden", "a b+c%20", "île/港"]
    rows = [("flows", key, json.dumps({"@id": key}, ensure_ascii=False)) for key in ids]
    documents = spark.createDataFrame(
        rows, "kind string, entity_id string, doc_json string"
    )
    write_document_files(documents, f"{tmp_path}/entities/tree")
    write_archives(
        documents.coalesce(1), f"{tmp_path}/entities/zips", "all", per_archive=4
    )

    assert len(list(tmp_path.glob("entities/zips/*.zip"))) == 2
    actual = Inputs.from_folder(spark, str(tmp_path)).entities.select(
        "repo", *documents.columns
    )
    expected = [(repo, *row) for repo in ("tree", "zips") for row in rows]
    assert sorted(actual.collect()) == sorted(expected)


def test_scan_writes_typed_catalogs_and_quarantine(spark, awkward_folder, tmp_path):
    ingest.scan_entities(spark, awkward_folder, out=str(tmp_path))
    flows = spark.read.parquet(f"{tmp_path}/catalog/flows")
    oil = collect_by_key(flows, "entity_id")["oil"]
    assert [prop.conversionFactor for prop in oil.flowProperties] == [1.0, 950.0]
    assert "exchanges" not in flows.columns
    dq_system = spark.read.parquet(f"{tmp_path}/catalog/dq_systems").first()
    assert dq_system.indicators[0].scores[0].uncertainty == 1.2

    reason_counts = (
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").count()
    )
    assert dict(reason_counts.collect()) == {
        "empty": 3,
        "id_mismatch": 1,
        "malformed": 7,
    }


def test_only_application_owned_folders_can_be_deleted(spark, tmp_path):
    with pytest.raises(ValueError, match="did not make it"):
        files.discard(spark, str(tmp_path))
    with scratch.scratch_scope(spark):
        (folder,) = run_concurrently(
            spark, lambda: scratch.create_scratch_folder(spark, "test")
        )
        assert files.exists(spark, folder)
    assert tmp_path.exists() and not files.exists(spark, folder)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_root(fake_spark) == "hdfs:///shared"
