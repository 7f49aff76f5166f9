"""Build minimal .xlsx workbooks for tests."""

import io
import string
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell styles: 0 = general, 1 = built-in date, 2 = custom date, 3 = custom number with date format characters in a quoted literal.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yy"/>'
    '<numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/>'
    '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def workbook(sheets, shared_strings="", from_1904=False) -> bytes:
    """Build an .xlsx file. ``sheets`` maps sheet names to rows of cells: strings, numbers, ``RawCell`` or None."""
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{sheet_id}" r:id="sheet{sheet_id}"/>'
        for sheet_id, name in enumerate(sheets)
    )
    part_specs = {
        f"sheet{sheet_id}": ("worksheet", "worksheet", _build_sheet_xml(rows))
        for sheet_id, rows in enumerate(sheets.values())
    }
    part_specs |= {
        "styles": ("styles", "styleSheet", STYLES_XML),
        "sharedStrings": ("sharedStrings", "sst", shared_strings),
    }
    workbook_xml = (
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{workbook_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            {
                name: (rel_type, f"{name}.xml")
                for name, (rel_type, _, _) in part_specs.items()
            }
        ),
        **{
            f"xl/{name}.xml": f'<{tag} xmlns="{SPREADSHEET_NS}">{xml}</{tag}>'
            for name, (_, tag, xml) in part_specs.items()
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_relationships_xml(relationships):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def _build_sheet_xml(rows):
    def build_cell_xml(cell_ref, value):
        if isinstance(value, str):
            value = RawCell(
                't="inlineStr"', f"<is><t>{escape(value, {'\r': '&#13;'})}</t></is>"
            )
        raw_cell = (
            value if isinstance(value, RawCell) else RawCell("", f"<v>{value}</v>")
        )
        return (
            ""
            if value is None
            else f'<c r="{cell_ref}" {raw_cell.attributes}>{raw_cell.content}</c>'
        )

    def build_row_xml(row_number, values):
        cells = (
            build_cell_xml(f"{column_letter}{row_number}", value)
            for column_letter, value in zip(string.ascii_uppercase, values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return f"<sheetData>{''.join(build_row_xml(row_number, values) for row_number, values in enumerate(rows, 1))}</sheetData>"
