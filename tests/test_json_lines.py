import pandas as pd

from curata.functions.json_lines import line_fields_udf, read_object, scan_object

KEYS = ("id", "t")


def test_values_keep_their_json_text():
    assert read_object('{"id": "R1", "t": 21.50}', KEYS) == ["R1", "21.50"]
    assert read_object('{"t": 1E+2}', KEYS) == [None, "1E+2"]
    assert read_object('{"t": true}', KEYS) == [None, "true"]
    assert read_object('{"t": null}', KEYS) == [None, None]


def test_bare_special_numbers_parse():
    assert read_object('{"t": NaN}', KEYS) == [None, "NaN"]
    assert read_object('{"t": Infinity}', KEYS) == [None, "Infinity"]
    assert read_object('{"t": -Infinity}', KEYS) == [None, "-Infinity"]


def test_not_exactly_one_object_fails():
    for line in ["", "   ", "[1]", "null", '"s"', '{"id": "a"', '{"id":"a",}', "{'id':'a'}", '{"id":"a"} junk', '{"t": +INF}']:
        assert read_object(line, KEYS) is None, line


def test_white_space_and_empty_object():
    assert read_object('  {"id": "x"}  ', KEYS) == ["x", None]
    assert read_object("{}", KEYS) == [None, None]


def test_escaped_and_raw_non_ascii_agree():
    assert read_object('{"id": "\\u00e9t\\u00e9"}', KEYS) == read_object('{"id": "été"}', KEYS)


def test_nested_values_keep_text_as_written():
    line = '{"t": {"a": 1,  "b": [1, 2]}}'
    assert read_object(line, KEYS) == [None, '{"a": 1,  "b": [1, 2]}']
    assert scan_object(line) == {"t": '{"a": 1,  "b": [1, 2]}'}


def test_repeated_key_keeps_last():
    assert read_object('{"id": "a", "id": "b"}', KEYS) == ["b", None]


def test_batches_keep_every_line():
    parse = line_fields_udf(KEYS, KEYS).func
    found = parse(pd.Series(['{"id": "a", "t": 1.50}', "{", None]))
    assert found.values.tolist() == [["a", "1.50", True], [None, None, False], [None, None, False]]
    assert parse(pd.Series([], dtype=object)).shape == (0, 3)
