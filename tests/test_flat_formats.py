"""Compare the bronze parsers with Python's standard parsers on randomly corrupted files."""

import csv
import io
import json
import random
import re
from xml.etree import ElementTree

import pytest

from sheetmill.operators import bronze
from sheetmill.queries.bronze import bronze_rescue_malformed
from sheetmill.sources.datasets import load
from sheetmill.sources.folders import decode_content
from tests.building import append_parquet_file, file, make_df
from tests.comparing import bag

VALID_TEXTS = {
    "json": '{\n  "a": "x\\"y\\u00e9",\n  "b": "",\n  "c d": "1\\n2"\n}',
    "xml": "<timesheet>\n  <a>x &amp; y</a>\n  <b></b>\n  <c_d> 1\n2</c_d>\n</timesheet>",
    "csv": '"a","b","c d"\n"x""y","","1\n2"\n',
}
CORRUPTION_FRAGMENTS = {
    "json": [
        *'",:{}[]\\\t\n a1',
        "null",
        '"a": "",',
        "\\/",
        "\\ud83d\\ude00",
        "'",
        "/**/",
    ],
    "xml": [
        *"<>/&;\"' a1\r\x01é",
        *["\r\n", "]]>", "&lt;", "&amp;lt;", "&#13;", "&#x1F600;", "&#0;", "&nbsp;"],
        *[
            "<![CDATA[<&]]>",
            "<!-- <f/> -->",
            "<?go on?>",
            ' id="1"',
            "<e>v</e>",
            "<e/>",
            "<a/>",
        ],
    ],
    "csv": [*'",\n a', "\r\n", '""', ',"a"', '"e",'],
}


def read_json(text):
    members = json.loads(text, object_pairs_hook=tuple)
    is_flat = isinstance(members, tuple) and all(
        isinstance(value, str) for _, value in members
    )
    # Raises on unpaired surrogates, which Python parses but UTF-8 cannot encode.
    json.dumps(members, ensure_ascii=False).encode()
    return members if is_flat else []


def read_xml(text):
    # Bronze preserves carriage returns. Swap them for tabs to bypass XML newline normalization.
    root = ElementTree.fromstring(text.replace("\r", "\t"))
    is_flat = root.tag == "timesheet" and not any(len(child) for child in root)
    pairs = [(child.tag, (child.text or "").replace("\t", "\r")) for child in root]
    return pairs if is_flat else []


def read_csv(text):
    header, values = csv.reader(io.StringIO(text, newline=""), strict=True)
    header_row, data_row = (",".join(map(quoted, cells)) for cells in (header, values))
    variants = [
        header_row + sep + data_row + end
        for sep in ("\n", "\r\n")
        for end in LINE_ENDINGS
    ]
    return list(zip(header, values, strict=True)) if text in variants else []


def quoted(cell):
    return '"' + cell.replace('"', '""') + '"'


LINE_ENDINGS = ("", "\n", "\r\n")
READERS = {"json": read_json, "xml": read_xml, "csv": read_csv}


def expected_record(text, file_format):
    try:
        pairs = READERS[file_format](text)
    except (ValueError, ElementTree.ParseError, csv.Error):
        return None
    return sorted(pairs) if pairs and len(dict(pairs)) == len(pairs) else None


def generate_corrupted_texts(file_format, count):
    rng = random.Random(3)
    for _ in range(count):
        text = VALID_TEXTS[file_format]
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(text) + 1)
            fragment = rng.choice(["", *CORRUPTION_FRAGMENTS[file_format]])
            text = text[:offset] + fragment + text[offset + rng.choice([0, 0, 1, 99]) :]
        yield text


def parse_records(spark, texts, file_format):
    files = [file(f"{i}.{file_format}", text) for i, text in enumerate(texts)]
    parsed_df = bronze.parse_files(make_df(spark, files, "flat_files"))
    records_by_path = dict(parsed_df.select("path", "record").collect())
    return [records_by_path[path] for path, *_ in files]


@pytest.mark.parametrize("file_format", VALID_TEXTS)
def test_parser_matches_stdlib(spark, file_format):
    texts = list(generate_corrupted_texts(file_format, 4000))
    expected = [expected_record(text, file_format) for text in texts]
    assert 200 < expected.count(None) < len(texts) - 200
    actual = parse_records(spark, texts, file_format)
    assert [case for case in zip(texts, actual, expected) if case[1] != case[2]] == []


@pytest.mark.parametrize(
    ("file_format", "escape"), [("json", '\\"'), ("xml", "&quot;"), ("csv", '""')]
)
def test_long_values_with_many_escapes_are_not_truncated(spark, file_format, escape):
    text = VALID_TEXTS[file_format].replace("1", f"z{escape}" * 100_000)
    [record] = parse_records(spark, [text], file_format)
    assert record[-1].value.strip() == 'z"' * 100_000 + "\n2"


def test_xml_prolog_and_attribute_validation_matches_stdlib(spark):
    # The first five cases are well-formed; the rest are intentionally malformed.
    cases = [
        ("<?xml version='1.0' encoding=\"UTF-8\" standalone='no' ?>", ""),
        ('<!DOCTYPE timesheet SYSTEM "a>b.dtd">', ""),
        (
            "<!DOCTYPE timesheet [<!ELEMENT a (#PCDATA)> <!-- ] --> <!ENTITY e '<i x=\"1\"/>]'>]>",
            "",
        ),
        ("", """ x="1" y=' x="2"'"""),
        ('<!-- <b x="1" x="2"> -->', ' x="1" xx="2"'),
        ("", """ x="1" y="" x = '2'"""),
        ('<?xml version="banana" foo="1"?>', ""),
        ('<?xml version="1.0" standalone="yes" encoding="UTF-8"?>', ""),
        ("<!DOCTYPE timesheet [nonsense]>", ""),
    ]
    texts = [
        f"{prolog}<timesheet><a{attributes}>1</a></timesheet>"
        for prolog, attributes in cases
    ]
    expected = [expected_record(text, "xml") for text in texts]
    assert (
        parse_records(spark, texts, "xml")
        == expected
        == [[("a", "1")]] * 5 + [None] * 4
    )


def test_non_utf8_file_is_malformed(spark):
    files_df = make_df(
        spark, [file("a.csv", '"Site"\n"Köln"\n'.encode("latin-1"))], "pdf_files"
    )
    assert bronze.get_malformed_files(decode_content(files_df)).count() == 1


def reference_rescue(path, text):
    if path.endswith(".xml") and text.endswith("</timesheet>"):
        return re.findall(r"(?s)\n  <([^<>\n]+)>(.*?)</\1>", text)
    if path.endswith(".csv") and (
        match := re.fullmatch(r'(?s)"(.*?)"\n"(.*)"\n', text)
    ):
        header, values = (row.split('","') for row in match.groups())
        return list(zip(header, values)) if len(header) == len(values) else []
    return []


@pytest.fixture
def damaged_dir(spark, tmp_path):
    files = [
        file(f"{i}.{file_format}", text)
        for file_format in VALID_TEXTS
        for i, text in enumerate(
            ["", '"\n', '""\n""\n', *generate_corrupted_texts(file_format, 500)]
        )
    ]
    append_parquet_file(tmp_path / "flat_files.parquet", files, "flat_files")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["damaged_dir", "data_dir"])
def test_rescue_recovers_every_unescaped_file(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (path, position, *pair): 1
        for path, text in load(spark, data_dir, "flat_files")
        .select("path", "content")
        .collect()
        if path.endswith((".xml", ".csv")) and expected_record(text, path[-3:]) is None
        for position, pair in enumerate(reference_rescue(path, text))
    }
    assert {path[-3:] for path, *_ in expected} == {"xml", "csv"}
    assert bag(bronze_rescue_malformed(spark, data_dir)) == expected
