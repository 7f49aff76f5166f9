"""Reference parsers that read CSV files with the standard library and workbooks with regexes over their XML."""

import csv
import html
import io
import re
import zipfile
from datetime import datetime, timedelta

from tests.by_hand import values


def parse_csv_fields(content):
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    for record in records:
        if len(record) <= len(header):
            yield dict(reversed(list(zip(header, record + [""] * len(header)))))


def parse_csv_records(content, schema):
    for fields in parse_csv_fields(content):
        yield {
            f.name: values.typed(fields.get(f.name) or None, f.dataType.simpleString())
            for f in schema
        }


def sheets(content):
    """Parse each sheet into {row number: {column letters: (text, number)}}; return None if not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    strings = [
        _extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    format_ids = re.findall(
        r'numFmtId="(\d+)"', parts["xl/styles.xml"].split("<cellXfs")[1]
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes, inner_xml):
        raw_value = "".join(re.findall("<v>(.*?)</v>", inner_xml))
        if attributes.get("t") in ("s", "inlineStr"):
            text = strings[int(raw_value)] if raw_value else _extract_text(inner_xml)
            return text and (text, text)
        if attributes.get("t") == "e" or not raw_value:
            return None
        number = repr(float(raw_value)).removesuffix(".0")
        is_date = format_ids[int(attributes.get("s", 0))] in ("14", "22", "164")
        return (
            str(epoch + timedelta(seconds=round(float(raw_value) * 86_400)))
            if is_date
            else number
        ), number

    def parse_rows(xml):
        cells_by_row = {}
        for letters, row_no, attributes, inner_xml in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', xml, re.S
        ):
            if value := parse_cell(
                dict(re.findall(r'(\w+)="(\w+)"', attributes)), inner_xml
            ):
                cells_by_row.setdefault(int(row_no), {})[letters] = value
        return cells_by_row

    rels = dict(
        re.findall(
            r'Id="(\w+)" Type="[^"]*" Target="([^"]*)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )
    tabs = re.findall(
        r'<sheet name="([^"]*)"[^>]* r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    return {
        html.unescape(name): parse_rows(
            parts["xl/" + rels[rel_id].removeprefix("/xl/")]
        )
        for name, rel_id in tabs
    }


def parse_sheet_records(content, entity):
    rows = sorted(((sheets(content) or {}).get(entity.sheet) or {0: {}}).items())
    header = rows[0][1]
    letters = dict(
        zip(
            map(str.lower, values.column_names(text for text, _ in header.values())),
            header,
        )
    )
    for row_no, cells in rows[1:]:
        record = {"sheet_row": row_no}
        for field in entity.source_schema:
            dtype = field.dataType.simpleString()
            record[field.name] = values.typed(
                cells.get(letters.get(field.name), (None, None))[dtype != "string"],
                dtype,
            )
        yield record


def _extract_text(xml):
    def decode_entity(match):
        return chr(int(match[1])) if match[1] else html.unescape(match[0])

    return re.sub(
        r"&#(\d+);|&\w+;",
        decode_entity,
        "".join(re.findall("<t(?: [^>]*)?>(.*?)</t>", xml, re.S)),
    )
