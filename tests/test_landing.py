"""Tests for reading listing pages and landing folders. All files are synthetic, and many are deliberately corrupt."""

import csv
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from balancete.functions.periods import Quarter
from balancete.plans import intake
from balancete.plans import queries as jobs
from balancete.schemas import LEDGER_FIELDS
from balancete.sources import landing, queries
from balancete.sources.cutting import cut_into_blocks
from balancete.sources.folders import list_files
from tests.support import odd_tables, plain_files
from tests.support.builders import (
    LEDGER_CSV_HEADER,
    make_zip_archive,
    make_sheet_xml,
    make_workbook,
    write_tree,
)
from tests.support.compare import assert_rows_equal, read_table_rows

LANDING_TREE = odd_tables.build_landing_tree()


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    return list_files(
        spark, write_tree(tmp_path_factory.mktemp("odd names") / "100% é", LANDING_TREE)
    )


def select_with_file_name(df, *columns):
    return df.select(F.substring_index("file_path", "/", -1), *columns)


def test_listing_links_and_download_plan_match_reference(spark, data_dir):
    pages = read_table_rows(data_dir, "listing_pages")
    links_by_url = plain_files.extract_links_by_url(pages)
    expected = [
        (url, link_no, href)
        for url in links_by_url
        for link_no, href in enumerate(links_by_url[url], 1)
    ]
    assert_rows_equal(queries.extract_listing_links(spark, data_dir), expected)
    assert_rows_equal(
        jobs.plan_archive_downloads(spark, data_dir),
        plain_files.build_download_plan(pages),
    )


def test_latest_year_requires_four_digits_and_trailing_slash(spark, odd_dir):
    years_df = queries.latest_listing_years(spark, odd_dir).select(
        "latest_year", "year_url"
    )
    assert_rows_equal(
        years_df, [(2025, "https://a.example/2025/"), (2020, "https://b.example/2020/")]
    )


def test_list_files_includes_empty_and_underscore_prefixed_files(files):
    assert_rows_equal(
        files.select("file_path", "n_bytes"),
        [(path, len(content)) for path, content in LANDING_TREE.items()],
    )


def test_ingest_stores_records_file_report_and_quarantine(files, store):
    assert_rows_equal(
        intake.ingest_quarter_folders(files, store),
        plain_files.parse_landing_tree(LANDING_TREE),
    )
    unreadable_df = store.read(intake.FILES).where("status = 'unreadable'")
    assert dict(
        select_with_file_name(
            unreadable_df, F.substring_index("reason", ":", 1)
        ).collect()
    ) == {
        "latin.csv": "not UTF-8",
        "open_quote.csv": "ends inside quotes",
        "collision.csv": "header names collide",
        "empty.csv": "no header",
        "cut.xlsx": "damaged workbook",
        "cut.zip": "damaged archive",
    }
    assert_rows_equal(
        select_with_file_name(
            store.read(intake.OVERLONG_RECORDS), landing.OVERLONG_COLUMN
        ),
        [("tabs.txt", "1\t2\t3\t4\t5\t6")],
    )


def test_file_report_lists_each_path_once(spark, data_dir):
    landing_files = plain_files.read_landing_files(data_dir)
    report = queries.landing_file_report(spark, data_dir).collect()
    assert sorted(row.file_path for row in report) == sorted(
        landing_files | plain_files.extract_files(landing_files)
    )
    read_paths = {row.file_path for row in report if row.status == "read"}
    paths_with_records = {
        record[0] for record in plain_files.parse_landing_tree(landing_files)
    }
    assert (
        paths_with_records
        <= read_paths
        <= set(plain_files.select_quarterly_ledgers(landing_files))
    )


@pytest.mark.parametrize(
    ("pattern", "endings"),
    [
        (landing.TEXT_FILE_PATTERN, (".csv", ".txt")),
        (landing.WORKBOOK_PATTERN, (".xlsx",)),
    ],
)
def test_ingests_unarchived_files_from_any_folder(
    spark, data_dir, tmp_path, store, pattern, endings
):
    landing_files = plain_files.read_landing_files(data_dir)
    files_df = list_files(spark, write_tree(tmp_path / "landing", landing_files))
    assert_rows_equal(
        intake.ingest_loose_files(files_df, pattern, store),
        plain_files.parse_records(landing_files, endings),
    )


def test_parses_workbook_cells(spark, tmp_path):
    shared_strings_xml = "<si><t>Descricao</t></si><si><r><t> a</t></r><r><t>;b </t></r><rPh><t>x</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row><c r="A1" t="s"><v>2</v></c><c r="B1"/></row>'
        '<row><c r="B2" t="s"><v>0</v></c><c t="str"><v>DATA</v></c><c r="AA2" t="str"><v>reg_ans</v></c></row>'
        '<row><c r="B4" t="s"><v>1</v></c><c r="C4"><v>45748.9</v></c><c r="AA4"><v>1.2300E+3</v></c></row>'
        '<row><c r="A5"><v>1</v></c></row><row><c r="AA6"><v>-5.0E-7</v></c></row>'
    )
    files_df = list_files(
        spark,
        write_tree(tmp_path, {"a.xlsx": make_workbook(rows_xml, shared_strings_xml)}),
    )
    lines_df = (
        landing.open_files(files_df, landing.WORKBOOK_PATTERN)
        .lines()
        .orderBy("line_no")
    )
    expected = [
        ("2025-04-01", "1230", " a;b "),
        (None, None, None),
        (None, "-0,0000005", None),
    ]
    assert lines_df.select("data", "reg_ans", "descricao").collect() == expected


def test_workbook_is_split_into_blocks_and_rejected_if_last_row_is_corrupt(
    spark, tmp_path
):
    values = [f'line\n"{i}"' for i in range(50)]
    rows_xml = make_sheet_xml([["descricao"], *([value] for value in values)])
    workbooks = {
        "sound.xlsx": make_workbook(rows_xml),
        "spoilt.xlsx": make_workbook(rows_xml + "<row><c><v>x</v></c></row>"),
    }
    delivery = landing.open_files(
        list_files(spark, write_tree(tmp_path, workbooks)),
        landing.WORKBOOK_PATTERN,
        block_bytes=64,
    )
    assert delivery.blocks.count() > 20
    assert_rows_equal(
        delivery.lines().select("file_path", "descricao"),
        [("sound.xlsx", value) for value in values],
    )
    assert_rows_equal(
        delivery.report().select("file_path", "status"),
        zip(workbooks, ["read", "unreadable"]),
    )


@pytest.mark.parametrize("block_bytes", [1, 37, 400])
def test_records_are_preserved_across_block_boundaries(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    buffer = io.StringIO()
    rows = [
        [
            "".join(rng.choices('ab;"\n\né', k=rng.randrange(1, 9)))
            for _ in LEDGER_FIELDS
        ]
        for _ in range(60)
    ]
    csv.writer(buffer, delimiter=";").writerows(rows)
    text = f"\ufeff\n\n{LEDGER_CSV_HEADER}\n{buffer.getvalue().removesuffix(chr(13) + chr(10))}"
    tree = {
        "loose.csv": text,
        "packed.zip": make_zip_archive({"member.csv": text}),
        "open.csv": text + '\n"a\nb\n',
    }
    files_df = list_files(
        spark,
        write_tree(
            tmp_path, {f"Trimestres/2024/1T/{name}": tree[name] for name in tree}
        ),
    )
    lines_df = (
        landing.open_quarter_folders(files_df, block_bytes)
        .lines()
        .orderBy("file_path", "line_no")
    )
    expected = [(name, *row) for name in ("loose.csv", "member.csv") for row in rows]
    assert select_with_file_name(lines_df, *LEDGER_FIELDS).collect() == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_archive_member_is_parsed_across_partitions(spark, tmp_path):
    archive = make_zip_archive({"a.csv": LEDGER_CSV_HEADER + "\n;1;4;x;1;2" * 5000})
    delivery = landing.open_quarter_folders(
        list_files(spark, write_tree(tmp_path, {"Trimestres/2024/1T/a.zip": archive})),
        500,
    )
    partition_sizes = [
        row["count"]
        for row in delivery.lines().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000
    assert max(partition_sizes) < 3000


@pytest.mark.filterwarnings("ignore:Overlapped entries")
@pytest.mark.parametrize("in_storage", [False, True])
def test_corrupt_archive_or_workbook_does_not_fail_task(tmp_path, in_storage):
    rng = random.Random(0)
    workbook = LANDING_TREE["Trimestres/2024/2T/book.xlsx"]
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_files = [
        ("a.xlsx", workbook),
        *(
            (
                "a.zip",
                make_zip_archive({"é.csv": LEDGER_CSV_HEADER, "b.txt": "x"}, method),
            )
            for method in compression_methods
        ),
    ]
    n_corrupt = 0
    for name, content in valid_files * 1000:
        offset = rng.randrange(len(content))
        content = (
            content[:offset]
            + rng.randbytes(rng.randrange(3))
            + content[offset + rng.randrange(3) :]
        )
        (tmp_path / name).write_bytes(content)
        source = (
            {"location": f"file:{tmp_path / name}"}
            if in_storage
            else {"file_bytes": content}
        )
        file = {"file_path": f"Trimestres/2024/1T/{name}", "start": None, **source}
        n_corrupt += any(
            [
                block.damage
                for block in cut_into_blocks(
                    file, landing.QUARTER_LEDGER_PATTERN, True, 100
                )
            ]
        )
    assert n_corrupt > 2500


def test_latest_quarters_count_only_ledgers_including_archived_and_unreadable(files):
    assert landing.find_latest_quarters(files, 2) == [
        Quarter("2024", "4T"),
        Quarter("2024", "3T"),
    ]
    assert len(landing.find_latest_quarters(files, 9)) == 4


def test_archive_members_and_header_profile_match_reference(spark, data_dir):
    landing_files = plain_files.read_landing_files(data_dir)
    assert_rows_equal(
        jobs.extract_archives(spark, data_dir),
        plain_files.list_archive_members(landing_files),
    )
    assert_rows_equal(
        jobs.profile_ledger_headers(spark, data_dir),
        plain_files.header_profile(landing_files),
    )


def test_combined_records_keep_extra_columns_and_drop_empty_ones(files, store):
    intake.profile_headers(files, store)
    records_df = store.read(intake.ALL_COLUMNS)
    assert_rows_equal(
        records_df.drop("other_fields"),
        plain_files.parse_records(LANDING_TREE, (".csv", ".txt")),
    )
    extra_fields = [row.other_fields for row in records_df.collect()]
    assert [
        fields["nota útil"] for fields in extra_fields if "nota útil" in fields
    ] == ["a;b"]
    assert not any("vazio" in fields for fields in extra_fields)


def test_profile_headers_preserves_all_values_with_10000_columns(
    spark, tmp_path, store
):
    headers = [
        ";".join(f"c{file_no}-{column_no}" for column_no in range(100))
        for file_no in range(100)
    ]
    tree = {
        f"{i}.csv": f"{header}\n{header.upper()}" for i, header in enumerate(headers)
    }
    assert (
        intake.profile_headers(
            list_files(spark, write_tree(tmp_path / "landing", tree)), store
        ).count()
        == 10_000
    )
    values = dict(
        store.read(intake.ALL_COLUMNS).select(F.explode("other_fields")).collect()
    )
    assert values == {
        name: name.upper() for header in headers for name in header.split(";")
    }


def read_file_tree(root) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_unpack_is_idempotent_and_never_writes_to_landing_folder(
    spark, tmp_path, store
):
    landing_dir = write_tree(tmp_path / "landing", LANDING_TREE)
    for _ in range(2):
        intake.unpack_archives(
            list_files(spark, landing_dir), str(tmp_path / "out"), store
        )
        assert read_file_tree(tmp_path / "out") == plain_files.extract_files(
            LANDING_TREE
        )
    with pytest.raises(ValueError, match="is the landing folder"):
        intake.unpack_archives(list_files(spark, landing_dir), f"{landing_dir}/", store)
    assert read_file_tree(tmp_path / "landing") == LANDING_TREE


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_keeps_last_duplicate_member_and_rejects_archive_with_bad_checksum(
    spark, tmp_path, store
):
    duplicates_zip = io.BytesIO(make_zip_archive({"a.csv": "data\nfirst"}))
    with zipfile.ZipFile(duplicates_zip, "a") as writer:
        writer.writestr("a.csv", "data\nlast")
    valid_zip = make_zip_archive(
        {"b.csv": "data\nsound", "c.csv": "data\nspoilt"}, zipfile.ZIP_STORED
    )
    corrupt_zip = valid_zip.replace(b"spoilt", b"SPOILT")
    tree = {
        "Trimestres/2024/1T/a.zip": duplicates_zip.getvalue(),
        "Trimestres/2024/1T/b.zip": corrupt_zip,
    }
    files_df = list_files(spark, write_tree(tmp_path / "landing", tree))

    members_df = intake.unpack_archives(files_df, str(tmp_path / "out"), store)
    assert_rows_equal(
        members_df.select("member_name", F.col("damage").isNotNull()),
        [("a.csv", False), (None, True)],
    )
    assert [path.read_text() for path in (tmp_path / "out").rglob("*.csv")] == [
        "data\nlast"
    ]
    assert_rows_equal(
        landing.open_quarter_folders(files_df).lines().select("data"), [("last",)]
    )


def test_unpack_reports_archives_with_unwritable_members_and_extracts_the_rest(
    spark, tmp_path, store
):
    archives = {
        "file.zip": {"dados": "1", "also.csv": "2"},
        "folder.zip": {"dados/y.csv": "3"},
        "itself.zip": {"x": "4", "x/y.csv": "5"},
        "long.zip": {"é" * 140: "6", "short.csv": "7"},
        "blocked.zip": {"earlier/z.csv": "8"},
    }
    landing_dir = write_tree(
        tmp_path / "landing",
        {
            f"Trimestres/2024/1T/{name}": make_zip_archive(archives[name])
            for name in archives
        },
    )
    output_dir = write_tree(tmp_path / "out", {"Trimestres/2024/1T/earlier": "0"})
    for _ in range(2):
        members_df = intake.unpack_archives(
            list_files(spark, landing_dir), output_dir, store
        )
        actual_df = members_df.select(
            F.substring_index("archive_path", "/", -1),
            "member_name",
            F.isnull("damage"),
        )
        rejected_rows = [
            (name, None, False) for name in archives if name != "folder.zip"
        ]
        assert_rows_equal(
            actual_df, [("folder.zip", "dados/y.csv", True), *rejected_rows]
        )
        assert read_file_tree(tmp_path / "out/Trimestres/2024/1T") == {
            "earlier": b"0",
            "dados/y.csv": b"3",
        }
