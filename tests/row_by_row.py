"""Row-by-row, in-memory reference implementation of the loaders, used to verify the parallel jobs."""

import csv
import io
import re

FIELD_COUNTS = {"departments": 2, "jobs": 2, "hired_employees": 5}
HIRES = "hired_employees"


def index_tables_by_id(rows_by_table):
    """Return the keyed tables as a ``{table: {id: row}}`` mapping."""
    return {
        table: {row[0]: row for row in rows_by_table.get(table, [])}
        for table in FIELD_COUNTS
    }


def resolve_target_table(file_name):
    return {f"{table}.csv": table for table in FIELD_COUNTS}.get(file_name)


def number(text, loose=False):
    match = re.fullmatch(r"\s*([+-]?\d+)(\.0)?\s*", text, re.ASCII)
    if match and (loose or not match[2]) and -(2**63) <= int(match[1]) < 2**63:
        return int(match[1])
    return None


def _text_file(content):
    return io.StringIO(content.removeprefix("\ufeff"), newline=None)


def lines_of(content):
    return [tuple(line.removesuffix("\n").split(",")) for line in _text_file(content)]


def records_of(content):
    return [tuple(record) for record in csv.reader(_text_file(content)) if record]


def _find_upload_violations(target, lines):
    if not lines:
        yield "empty_file", None
    if len(lines) > 1000:
        yield "line_limit", None
    if number(lines[0][0]) is None:
        yield "header", 1
    if target:
        yield from (
            ("field_count", line_no)
            for line_no, line in enumerate(lines, 1)
            if len(line) < FIELD_COUNTS[target]
        )
        key_slice = slice(3, 5) if target == HIRES else slice(1)
        yield from (
            ("not_integer", line_no)
            for line_no, line in enumerate(lines, 1)
            if None in map(number, line[key_slice])
        )


def apply_uploads(tables, uploads):
    report = []
    for upload_id, _, file_name, content in sorted(uploads):
        target = resolve_target_table(file_name)
        lines = lines_of(content)
        if violation := next(_find_upload_violations(target, lines), None):
            report.append((upload_id, target, "rejected", *violation, 0))
        elif not target:
            report.append((upload_id, None, "skipped", None, None, 0))
        else:
            table = tables[target]
            initial_count = len(tables[target])
            for line in lines:
                if target == HIRES:
                    row = (
                        max(table, default=0) + 1,
                        *line[1:3],
                        *map(number, line[3:5]),
                    )
                else:
                    row = (number(line[0]), line[1])
                table.setdefault(row[0], row)
            report.append(
                (upload_id, target, "loaded", None, None, len(table) - initial_count)
            )
    return report


def write_until_error(table, is_hires, records):
    for fields in records:
        row_id = number(fields[0], loose=is_hires)
        if len(fields) != 5 if is_hires else len(fields) < 2:
            return "field_count"
        if row_id is None or row_id in table:
            return "not_integer" if row_id is None else "duplicate_id"
        foreign_keys = [number(key, loose=True) for key in fields[3:]]
        table[row_id] = (
            (row_id, *fields[1:3], *foreign_keys) if is_hires else (row_id, fields[1])
        )
    return None


def apply_folder_files(tables, files):
    report = []
    for file_id, _, file_name, content in sorted(
        files, key=lambda file: (file[1], file[2], file[0])
    ):
        if target := resolve_target_table(file_name):
            initial_count = len(tables[target])
            violated_rule = write_until_error(
                tables[target], target == HIRES, records_of(content)
            )
            rows_written = len(tables[target]) - initial_count
            report.append(
                (
                    file_id,
                    target,
                    "stopped" if violated_rule else "loaded",
                    violated_rule,
                    violated_rule and rows_written + 1,
                    rows_written,
                )
            )
        else:
            report.append((file_id, None, "skipped", None, None, 0))
    return report


def apply_batches(tables, batch_rows):
    hires, report = tables[HIRES], []
    for batch_id, row_no, provided_id, *values in sorted(
        batch_rows, key=lambda row: row[:2]
    ):
        hire_id = max(hires, default=0) + 1 if provided_id is None else provided_id
        outcome = (
            "generated"
            if provided_id is None
            else "skipped" if hire_id in hires else "inserted"
        )
        report.append((batch_id, row_no, hire_id, outcome))
        hires.setdefault(hire_id, (hire_id, *values))
    return report


def apply_create_requests(tables, requests):
    report = []
    ordered_requests = sorted(set(requests), key=lambda row: (row[1], row[0]))
    for (
        request_id,
        _,
        entity,
        hire_id,
        name,
        date,
        department_id,
        job_id,
    ) in ordered_requests:
        hire = (hire_id, name, date, department_id, job_id)
        row_by_entity = {
            "hired_employee": hire,
            "department": (department_id, name),
            "job": (job_id, name),
        }
        row = row_by_entity.get(entity, (None,))
        if entity not in row_by_entity:
            status = "unknown_entity"
        elif None in row:
            status = "missing_value"
        else:
            status = (
                "created"
                if tables[f"{entity}s"].setdefault(row[0], row) is row
                else "duplicate_id"
            )
        report.append((request_id, entity, row[0], status))
    return report
