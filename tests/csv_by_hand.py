"""A sequential reference implementation of the parallel CSV loader, and malformed files for comparing the two."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping

_LINE_PATTERN = re.compile(r"(?!\Z)([^\r\n]*)(?:\r\n|\r|\n|\Z)")
_CELL_PATTERN = re.compile(
    r'"(?P<quoted>(?:[^"]|"")*+)(?P<closing>"?)(?P<more>[^,\r\n]*)|(?P<plain>[^,\r\n]*)'
)


def make_messy_files() -> dict[int, str]:
    rng = random.Random(3)
    cells = [
        "",
        "a",
        'b"c',
        '"d,e"',
        '"f""g"',
        '"h\ri\r\n\nj"',
        '"k"l',
        '"',
        "\u0085\u2028\x0c\ufeff",
        '"\n9,x\r"',
    ]

    def make_csv(header: str, endings: list[str], suffix: str) -> str:
        records = (
            ",".join([str(rng.randrange(300)), *rng.choices(cells, k=rng.randrange(5))])
            for _ in range(40)
        )
        return (
            header
            + "".join(
                rng.choice(endings) + record * (rng.random() > 0.1)
                for record in records
            )
            + suffix
        )

    long_prefix = "PassengerId,Sex" + "\r1,x" * 30
    files = [
        make_csv("PassengerId,Sex,berth,SEX", endings, "")
        for endings in (["\n"], ["\r\n"], ["\r"], ["\n", "\r", "\r\n"])
    ]
    files += [
        long_prefix + suffix
        for suffix in (
            "",
            "\n",
            "\r",
            "\r\n",
            "\n\r",
            "\r\r",
            '\r\n2,"a\r\n\nb\r"\r\n\r\n',
        )
    ]
    files += [
        make_csv('\ufeff"Passenger\r\nId",passengerid', ["\r\n"], "\r\n"),
        make_csv('"id"x,passengerid', ["\n"], "\n"),
    ]
    files += [
        make_csv("sex,deck", ["\r"], "\r"),
        "\n" + long_prefix,
        "",
        "\ufeff",
        "\ufeff\n",
        "\ufeff\ufeffpassengerid\n1",
    ]
    return dict(enumerate(files))


def _parse_records(text: str) -> Iterator[tuple[list[str], list[str] | None]]:
    """Yield ``(lines, cells)`` for each record. ``cells`` is ``None`` if the record's quoting is malformed."""
    pos = 0
    while pos < len(text):
        start, cells = pos, []
        while not cells or text[pos - 1 : pos] == ",":
            cells.append(_CELL_PATTERN.match(text, pos))
            pos = cells[-1].end() + 1
        is_malformed = any(
            cell["plain"] is None and (cell["more"] or not cell["closing"])
            for cell in cells
        )
        values = [
            (
                cell["plain"]
                if cell["quoted"] is None
                else cell["quoted"].replace('""', '"')
            )
            for cell in cells
        ]
        yield _LINE_PATTERN.findall(text[start : pos - 1]) or [""], (
            None if is_malformed else values
        )
        pos += text[pos - 1 : pos + 1] == "\r\n"


def load(
    files: Mapping[int, str], id_field: str
) -> tuple[dict[tuple, dict], list[tuple], int]:
    """Return documents keyed by ``(file_id, line_no)``, rejected ``(file_id, line_no, text)``, and the line count."""
    latest_by_id, rejected, line_count = {}, [], 0
    for file_id, text in sorted(files.items()):
        line_no, header = 1, None
        for lines, cells in _parse_records(text.removeprefix("\ufeff")):
            fields = dict(zip(header or [], cells or []))
            if line_no == 1 and cells:
                header = [name.lower() for name in cells]
            elif fields.get(id_field) and len(cells) <= len(header):
                latest_by_id[fields[id_field]] = (file_id, line_no), fields
            else:
                rejected += [
                    (file_id, number, line)
                    for number, line in enumerate(lines, line_no)
                ]
            line_no += len(lines)
        line_count += line_no - 1
    return dict(latest_by_id.values()), rejected, line_count
