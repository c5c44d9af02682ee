"""Test label clustering by spelling and meaning, and the connected components step both use."""

import random

import pytest

from sheetmill.operators.components import connected_components
from sheetmill.operators.extraction import day_lines, filter_pdfs, table_pairs
from sheetmill.operators.labels import field_label_mapping
from sheetmill.plans import medallion
from sheetmill.queries.silver import mapped_documents_to_silver
from sheetmill.sources.datasets import load
from sheetmill.sources.layouts import SILVER_ERRORS
from tests.building import file, make_df, make_html_table, parsed, sheet
from tests.comparing import bag

# Three synthetic templates that use different labels for the same six fields.
TEMPLATES = [
    ["Employee ID", "Employee Name", "Site", "Status", "Submit Date", "Cost Center"],
    ["Worker No.", "Worker", "Location", "State", "Sent On", "Account"],
    ["Badge", "Full Name", "Plant", "Outcome", "Handed In", "Charge To"],
]


def generate_fake_values(rng):
    return [
        rng.randrange(7_000_000, 8_000_000),
        f"{rng.choice(['Ormu', 'Tavik', 'Lenor'])}, {rng.choice(['Ixa', 'Bren', 'Sol'])}",
        f"{rng.choice(['NV', 'SQ'])}-{rng.randrange(10, 99)}-"
        + rng.choice(["Ulby", "Mor"]),
        rng.choice(["Approved", "Rejected"]),
        f"07/{rng.randrange(10, 29)}/2025 05:10 PM",
        f"CC-{rng.randrange(1000, 9999)}",
    ]


def test_mapping_infers_label_variants_without_merging_similar_fields(spark):
    rng, sheets = random.Random(1), []
    for i, labels in enumerate([TEMPLATES[0]] * 90 + TEMPLATES[1:] * 25):
        fields = dict(zip(labels, generate_fake_values(rng)))
        if i % 5 == 0:
            fields["Approved By"] = generate_fake_values(rng)[1]
        if i < 3:
            fields["Ernployee ID" if i else "Employee lD"] = fields.pop("Employee ID")
        sheets.append(sheet(f"{i}.pdf", fields))
    sheets += [
        file("null.pdf", None),
        file("cut off.pdf", '{"doc'),
        sheet("blank.pdf", {"": ""}),
    ]

    mapping = field_label_mapping(make_df(spark, sheets, "parsed_documents")).collect()
    expected = {
        label: canonical
        for labels in TEMPLATES
        for label, canonical in zip(labels, TEMPLATES[0])
    }
    expected |= dict.fromkeys(["Ernployee ID", "Employee lD"], "Employee ID")
    assert {row.field: row.mapped_field for row in mapping} == expected | {
        "Approved By": "Approved By"
    }
    by_field = {row.field: (row.silver_column, row.method) for row in mapping}
    assert by_field["Employee lD"] == ("employee_id", "spelling")
    assert by_field["Charge To"] == ("cost_center", "values")
    assert by_field["Approved By"] == ("approved_by", "itself")


@pytest.mark.parametrize("tables", ["data_dir", "large_dir"])
def test_worker_labels_in_sample_data_map_to_employee_columns(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    documents_df = filter_pdfs(load(spark, data_dir, "parsed_documents", spread=True))
    lines_df = mapped_documents_to_silver(spark, data_dir)
    assert bag(lines_df, "source_file") == bag(day_lines(documents_df), "path")
    first_lines = {
        row.source_file: row for row in lines_df.filter("line_no = 1").collect()
    }
    pairs = (
        table_pairs(documents_df)
        .filter("field IN ('Worker ID', 'Worker Name')")
        .collect()
    )
    worker_pairs = [pair for pair in pairs if pair.path in first_lines]
    assert {pair.field for pair in worker_pairs} == {"Worker ID", "Worker Name"}
    for pair in worker_pairs:
        if pair.field == "Worker Name":
            assert first_lines[pair.path].employee_name == pair.value
        elif pair.value.isdigit():
            assert first_lines[pair.path].employee_id == int(pair.value)
    assert (
        sum(row.rate not in (None, -1) for row in first_lines.values())
        > len(first_lines) / 2
    )


def test_saved_mapping_uses_first_value_among_mapped_labels(spark, warehouse):
    hours_html = (
        "<table><tr><th>Date</th><th>Task</th><th>Hours</th></tr>{}</table>".format(
            "".join(
                f"<tr><td>07/14/2025</td><td>x</td><td>{hours}</td></tr>"
                for hours in ("", "25")
            )
        )
    )
    header_html = make_html_table({"Staff No.": "5", "Badge": "6", "Site": "North"})
    documents_df = make_df(
        spark, [file("a.pdf", parsed(header_html, hours_html))], "parsed_documents"
    )
    mapping = [("Badge", "employee_id"), ("Staff No.", "employee_id")]
    mapping_df = make_df(spark, mapping, "field string, silver_column string")
    silver = medallion.mapped_documents_to_silver(documents_df, warehouse, mapping_df)
    assert bag(silver.read(), "line_no", "employee_id", "site", "hours") == {
        (1, 5, None, -1): 1
    }
    assert bag(warehouse.table(SILVER_ERRORS).read(), "line_no", "hours") == {
        (2, "25"): 1
    }


def test_connected_components_handles_long_chains_and_star_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 64)
    rng = random.Random(2)
    nodes = rng.sample(range(900), 900)
    groups = [nodes[:400], nodes[400:402], nodes[402:600], nodes[600:]]
    edges = [edge for chain in groups[:3] for edge in zip(chain, chain[1:])]
    edges += [(groups[3][0], leaf) for leaf in groups[3][1:]] * 2
    rng.shuffle(edges)

    nodes_by_component = {}
    for node, component in connected_components(
        make_df(session, edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )
