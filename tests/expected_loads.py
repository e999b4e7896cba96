"""Expected file loader output, computed with the standard library's CSV and JSON parsers."""

import csv
import json
from collections import defaultdict

from tests import brute_force as plain


def expected_upload_intake(uploads):
    for upload_id, name, size, uploaded_at, body in uploads:
        suffix = name.rpartition(".")[2].lower() if "." in name else None
        stored_name = f"{uploaded_at:%Y%m%d_%H%M%S}_{name}"
        shape = None
        if suffix not in ("csv", "json", "txt", "pdf", "xlsx", "xls"):
            status, stored_name = "bad_extension", None
        elif size > 524_288_000:
            status, stored_name = "too_large", None
        elif suffix in ("pdf", "xlsx", "xls"):
            status = "unsupported"
        elif (shape := _shape(suffix, body)) is None:
            status = "unreadable"
        elif 0 in shape:
            status = "empty"
        elif shape[0] < 10:
            status = "too_few_rows"
        else:
            status = "too_few_columns" if shape[1] < 2 else "accepted"
        yield upload_id, suffix, status, stored_name, *(shape or (None, None))


def expected_upload_previews(uploads):
    for *column, texts in _upload_columns(uploads):
        yield *column, plain.infer_type(texts), len(texts), None in texts, texts[:10]


def expected_upload_profiles(uploads):
    for *column, texts in _upload_columns(uploads):
        values = [text for text in texts if text]
        numbers = [plain.parse_field(text, "decimal") for text in values]
        is_numeric = bool(values) and None not in numbers
        counts = len(texts), len(texts) - len(values), len(set(values))
        yield *column, *counts, is_numeric, *plain.moments(
            numbers if is_numeric else []
        )


def expected_typed_records(lines, types):
    for file_id, line_no, text in lines:
        if line_no == 1 or not text:
            continue
        fields = next(csv.reader([text]))
        values = [
            plain.parse_field(field, data_type)
            for field, data_type in zip(fields, types)
        ]
        if len(fields) != len(types):
            yield file_id, line_no, "field_count", *[None] * len(types)
        elif any(field and value is None for field, value in zip(fields, values)):
            yield file_id, line_no, "bad_value", *[None] * len(types)
        else:
            yield file_id, line_no, None, *values


def expected_ledger_records(files):
    types = {
        "booked_on": "date",
        "account": "string",
        "amount": "decimal",
        "memo": "string",
    }
    for file_id, body in files:
        header, *records = plain.read_delimited(body or "") or [[]]
        for record_no, record in enumerate(records, start=1):
            fields = dict(zip(header, record))
            separator = "tab" if plain.detect_separator(body) == "\t" else "comma"
            values = (
                plain.parse_field(fields.get(name), data_type)
                for name, data_type in types.items()
            )
            yield file_id, record_no, separator, *values


def expected_weather_records(files):
    def str_or_none(value):
        return value if isinstance(value, str) else None

    def float_or_none(value):
        return float(value) if type(value) in (int, float) else None

    for file_id, body in files:
        for record_no, record in enumerate(
            plain.read_json_objects(body) or [], start=1
        ):
            wind = record["wind"] if isinstance(record.get("wind"), dict) else {}
            flags = record.get("flags")
            if not isinstance(flags, list) or any(
                flag != str_or_none(flag) for flag in flags
            ):
                flags = None
            yield (
                *(file_id, record_no, str_or_none(record.get("station"))),
                plain.parse_field(record.get("observed_on"), "date"),
                *(
                    float_or_none(record.get("temp_c")),
                    float_or_none(record.get("rain_mm")),
                ),
                *(
                    float_or_none(wind.get("speed")),
                    str_or_none(wind.get("heading")),
                    flags,
                ),
            )


def expected_json_fields(files):
    records = [
        record for _, body in files for record in plain.read_json_objects(body) or []
    ]
    values_by_path = defaultdict(list)

    def collect_fields(obj, prefix):
        for key, value in obj.items():
            values_by_path[prefix + key].append(value)
            if isinstance(value, dict):
                collect_fields(value, f"{prefix}{key}.")

    for record in records:
        collect_fields(record, "")
    for path, values in values_by_path.items():
        non_null = [value for value in values if value is not None]
        yield path, _json_type(non_null), len(values), len(records) - len(
            non_null
        ), len(records)


def expected_json_cells(files):
    for file_id, body in files:
        names, records = plain.read_json_table(body) or ([], {})
        for name in names:
            values = {label: record.get(name) for label, record in records.items()}
            data_type = _json_type(
                [value for value in values.values() if value is not None]
            )
            for label, value in values.items():
                text = value if isinstance(value, str) else None
                number = float(value) if type(value) in (int, float) else None
                yield file_id, label, name, data_type, text, number, _as_text(value)


def expected_file_records(name, body):
    """Return a file's (column names, records as dicts of strings), or None if it is rejected."""
    suffix = name.rpartition(".")[2].lower()
    if suffix == "json" and (parsed := plain.read_json_table(body)):
        names, records = parsed
        return names, [
            {key: _as_text(v) or None for key, v in r.items()} for r in records.values()
        ]
    if suffix not in ("csv", "txt"):
        return None
    if (
        records := plain.read_delimited(body, "," if suffix == "csv" else None)
    ) is None:
        return None
    header, *records = records or [[]]
    names, raw_names = [], [field or f"Unnamed: {i}" for i, field in enumerate(header)]
    for field in raw_names:
        candidates = (
            f"{field}.{n}"
            for n in range(1, 99)
            if f"{field}.{n}" not in raw_names + names
        )
        names.append(next(candidates) if field in names else field)
    return names, [
        dict(zip(names, plain.pad_record(record, len(names)))) for record in records
    ]


def expected_file_columns(files):
    tables = [
        parsed for name, body in files if (parsed := expected_file_records(name, body))
    ]
    records = [record for _, file_records in tables for record in file_records]
    type_sizes = {"boolean": 1, "int": 4, "date": 4}
    rows = []
    for name in {name for names, _ in tables for name in names}:
        values = [record[name] for record in records if record.get(name)]
        data_type = plain.infer_type(values)
        missing_count = len(records) - len(values)
        size = type_sizes.get(data_type, 8) * len(values)
        size = len("".join(values).encode()) if data_type == "string" else size
        rows.append(
            (
                name,
                data_type,
                sum(name in n for n, _ in tables),
                len(records),
                missing_count,
                size,
            )
        )
    return [(*row, sum(r[-1] for r in rows) / 2**20) for row in rows]


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _json_type(values):
    types = {type(value) for value in values}
    if types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        return "bigint"
    if types and types <= {int, float}:
        return "double"
    type_names = {bool: "boolean", list: "array", dict: "struct"}
    return type_names.get(types.pop(), "string") if len(types) == 1 else "string"


def _upload_columns(uploads):
    for (*_, body), (upload_id, suffix, status, *_) in zip(
        uploads, expected_upload_intake(uploads)
    ):
        if status != "accepted":
            continue
        if suffix == "json":
            objects = plain.read_json_objects(body)
            header = list(dict.fromkeys(key for record in objects for key in record))
            records = [
                [_as_text(record.get(key)) for key in header] for record in objects
            ]
        else:
            header, *records = plain.read_delimited(
                body, "," if suffix == "csv" else None
            )
        columns = zip(*(plain.pad_record(record, len(header)) for record in records))
        for position, (name, texts) in enumerate(zip(header, columns), start=1):
            yield upload_id, position, name, texts


def _shape(suffix, body):
    if not (body or "").removeprefix("\ufeff").strip():
        return None
    if suffix == "json":
        objects = plain.read_json_objects(body)
        return None if objects is None else (len(objects), len(set().union(*objects)))
    records = plain.read_delimited(body, "," if suffix == "csv" else None)
    if records is None or max(map(len, records)) > len(records[0]):
        return None
    return len(records) - 1, len(records[0])
