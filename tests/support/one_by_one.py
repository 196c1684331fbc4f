"""The rules as sequential Python, row by row, to compare the set-based jobs with."""

import csv
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

from tests.support.frames import OPEN_END_DT, SECOND


def apply_changes(history, changes):
    """Versions (name, price, start, end) after changes (seq, name, price, changed_at)."""
    versions = [list(version) for version in history]
    for _, name, price, at in sorted(
        set(changes), key=lambda change: (change[3], change[0])
    ):
        for version in versions:
            if name is not None and version[0] == name and version[3] == OPEN_END_DT:
                version[3] = at
        versions.append([name, price, at + SECOND, OPEN_END_DT])
    return versions


def cast_varchar(text):
    if text is not None and len(text.rstrip(" ")) > 10:
        raise ValueError(text)
    return text and text[:10]


def int32(number):
    if not -(2**31) <= number < 2**31:
        raise ValueError(number)
    return int(number)


def parse_integer(text):
    if not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        raise ValueError(text)
    return int32(int(text))


def apply_requests(table, requests):
    """The final rows, and (seq, outcome, rows before) for requests (seq, op, id, val, at)."""
    table, outcomes = list(table), []
    for seq, op, key, val, _ in sorted(
        set(requests), key=lambda call: (call[4], call[0])
    ):
        matches = [row for row in table if key is not None and row[0] == key]
        if op == "insert" or (op == "get_or_create" and not matches):
            try:
                table.append((key, cast_varchar(val)))
                outcome = "created"
            except ValueError:
                outcome = "failed"
        elif op == "delete":
            table = [row for row in table if row not in matches]
            outcome = "deleted" if matches else "missing"
        elif op in ("select", "get_or_create"):
            outcome = "found" if matches else "missing"
        else:
            outcome = "ignored"
        outcomes.append((seq, outcome, len(matches)))
    return table, outcomes


def parse_catalog_csv(text):
    """The records below a CSV file's header, or None if the header is wrong."""
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    records = [record for record in csv.reader(lines) if record]
    return (
        records[1:]
        if records[:1] == [["id", "category_id", "title", "price"]]
        else None
    )


def parse_valid_catalog_records(text):
    """The good (id, category_id, title, price) records of a CSV file."""
    for record in parse_catalog_csv(text) or []:
        try:
            number, category, title, price = (field or None for field in record)
            number, category, price = (
                n and parse_integer(n) for n in (number, category, price)
            )
        except ValueError:
            continue
        yield number, category, title, price


def parse_sheet_cells(content):
    """{(row, column): Decimal or text} for `sheet1`, or the reason why there is none."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable"

    def elements(part, tag):
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    relationships = elements("_rels/workbook.xml.rels", "Relationship")
    links = [dict(element.attributes.items()) for element in relationships]
    listed = elements("workbook.xml", "sheet")
    sheets = {
        sheet.getAttribute("name"): sheet.getAttribute("r:id") for sheet in listed
    }
    if "sheet1" not in sheets:
        return "no_sheet"
    tables = (
        link["Target"] for link in links if link["Type"].endswith("sharedStrings")
    )
    shared = [text(item, "t") for table in tables for item in elements(table, "si")]
    cells = {}
    for cell in elements(
        next(n["Target"] for n in links if n["Id"] == sheets["sheet1"]), "c"
    ):
        address = cell.getAttribute("r")
        kind = cell.getAttribute("t")
        place = int(address[1:]), "_ABCDE".index(address[0])
        if kind == "inlineStr":
            cells[place] = text(cell, "t")
        elif cell.childNodes:
            cells[place] = (
                shared[int(text(cell, "v"))]
                if kind == "s"
                else Decimal(text(cell, "v"))
            )
    return cells


def parse_workbook_rows(content):
    """A workbook's status, and the (row number, id, val) that it loads."""
    cells = parse_sheet_cells(content)
    if isinstance(cells, str):
        return cells, []
    if any(row > 1 and column > 2 for row, column in cells):
        return "bad_rows", []
    rows = []
    for row in sorted({row for row, _ in cells} - {1}):
        key = cells.get((row, 1))
        val = cells.get((row, 2))
        try:
            if isinstance(key, Decimal):
                key = int32(key.to_integral_value(ROUND_HALF_UP))
            elif key is not None:
                key = parse_integer(key)
            rows.append((row, key, cast_varchar(None if val is None else str(val))))
        except ValueError:
            return "bad_rows", []
    return "loaded", rows


def _tokenize_statements(script):
    """A script's statements as lists of tokens, with everything but literals in lower case."""
    statements = [[]]
    for token in re.findall(r"'(?:[^']|'')*'|[+-]?[\w.]+|\S", script):
        if token == ";":
            statements.append([])
        else:
            statements[-1].append(token if token.startswith("'") else token.lower())
    return [statement for statement in statements if statement]


def _parse_script_table(script):
    match _tokenize_statements(script):
        case [["create", "table", table, *columns], *inserts]:
            if columns != "( id int , val varchar ( 10 ) )".split():
                raise ValueError(columns)
        case _:
            raise ValueError(script)
    rows = []
    for *start, key, comma, val, end in inserts:
        if [
            *start,
            comma,
            end,
        ] != f"insert into {table} ( id , val ) values ( , )".split():
            raise ValueError(start)
        key = None if key == "null" else parse_integer(key)
        rows.append(
            (key, None if val == "null" else cast_varchar(val[1:-1].replace("''", "'")))
        )
    return table, rows


def run_scripts(scripts):
    """For each of the scripts (id, name, text) that succeeds, its table and rows by its id."""
    tables = {}
    for script_id, _, script in sorted(scripts):
        try:
            table, rows = _parse_script_table(script)
        except ValueError:
            continue
        tables.setdefault(table, (script_id, rows))
    return {script_id: (table, rows) for table, (script_id, rows) in tables.items()}


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )
