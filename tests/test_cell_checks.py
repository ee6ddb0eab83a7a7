"""Test the raw-text prefilter that lets the type checks skip well-typed payloads. All payloads are synthetic."""

import json

from frostline.operators import documents, station_files
from frostline.quality.checks import (
    find_non_numeric_csv_cells,
    find_non_numeric_json_cells,
)
from frostline.sources import tables
from tests.building import CSV_HEADER, make_document, make_grid_response, values

START_DATE = "2023-02-01"


def test_json_prefilter_selects_only_payloads_that_may_have_non_numeric_cells(frame):
    valid_doc = make_document(START_DATE, 2)
    invalid_doc = make_document(START_DATE, 2, rain_sum=[1, "2"])
    valid_daily_json = json.dumps(valid_doc["daily"])
    payloads = [
        json.dumps(valid_doc),
        json.dumps(valid_doc, indent=1),
        json.dumps(invalid_doc),
        json.dumps(invalid_doc | {"nested": {"daily": valid_doc["daily"]}}),
        json.dumps(invalid_doc)[:-1] + f', "x\\"daily": {valid_daily_json}}}',
        json.dumps(make_document(START_DATE, 2, rain_sum=[1, True])),
    ]
    responses_df = frame(
        tables.GRID_RESPONSES,
        [
            make_grid_response(START_DATE, 2) | {"payload": payload}
            for payload in payloads
        ],
    )
    assert values(
        find_non_numeric_json_cells(documents.validate_grid(responses_df)),
        "response_id",
    ) == [3, 4, 5, 6]

    invalid_doc_expr = f"parse_json('{json.dumps(invalid_doc)}') AS document"
    assert values(
        find_non_numeric_json_cells(
            responses_df.selectExpr("*", "true AS is_valid", invalid_doc_expr)
        ),
        "response_id",
    ) == [3, 4, 5, 6]


def test_csv_prefilter_has_no_false_negatives(frame):
    lines = [
        "2023,2,1,-5.5,gauge,,9,0,gauge",
        "2023,2,2,1e1,a, 1,9,0,",
        "2023,2,3,5.,a,1,9,0,",
        "2023,2,4,5,a,1,9,-,",
    ]
    contents = [
        f"{CSV_HEADER}{eol}{lines[0]}{eol}{eol}{line}{eol}"
        for eol in ("\n", "\r\n")
        for line in lines
    ]
    files_df = station_files.validate_files(
        frame(tables.STATION_FILES, [{"content": text} for text in contents])
    )
    invalid_cells = values(
        find_non_numeric_csv_cells(files_df), "file_id", "line_no", "value"
    )
    assert invalid_cells == [(3, 4, "5."), (4, 4, "-"), (7, 4, "5."), (8, 4, "-")]
