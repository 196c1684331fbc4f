"""Build XLSX workbooks from raw XML to test the reader independently of the library's writer."""

import io
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _build_relationships_xml(*relationships):
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    package_namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package_namespace}">{entries}</Relationships>'


def workbook(
    rows_xml: str,
    shared_strings_xml: str = "",
    sheet: str = "sheet1",
    styles_xml: str = "",
    settings_xml: str = "",
):
    """Build a workbook with the data in its second sheet, after a dummy sheet the reader must skip."""
    dummy_row_xml = '<row r="2"><c r="A2"><v>999</v></c></row>'
    worksheet_template = (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{{}}</sheetData></worksheet>"
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/data.xml"),
            ("sharedStrings", "strings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{settings_xml}<sheets>'
        f'<sheet name="notes" r:id="r0"/><sheet name="{sheet}" r:id="r1"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": worksheet_template.format(dummy_row_xml),
        "xl/worksheets/data.xml": worksheet_template.format(rows_xml),
        "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _cell(address: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def build_workbook(*rows, header=("id", "val"), sheet: str = "sheet1") -> bytes:
    """Build a workbook from a header and rows of Python values. None becomes a blank cell."""
    xml_rows = []
    for row_number, row in enumerate([header, *rows], start=1):
        cells = "".join(
            _cell(f"{column}{row_number}", value) for column, value in zip("ABCDE", row)
        )
        xml_rows.append(f'<row r="{row_number}">{cells}</row>')
    return workbook("".join(xml_rows), sheet=sheet)
