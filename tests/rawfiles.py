"""Write raw source files with the Python standard library, for tests.

Independent of Spark's writers, so reading them back tests the readers.
"""

import csv
import json
import os


def write_csv(path, rows, header=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        if header:
            w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def write_json_lines(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for r in records:
            f.write(json.dumps({k: v for k, v in r.items() if v is not None}, ensure_ascii=False) + "\n")


def write_json_array(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{k: v for k, v in r.items() if v is not None} for r in records], f,
                  ensure_ascii=False, indent=1)


def write_table_as_source(table_rows, columns, spec, path, files=1):
    """Write rows (dicts of raw text) of a raw table in the spec's source format."""
    os.makedirs(path, exist_ok=True)
    ext = "csv" if spec.file_type == "csv" else "json"
    chunks = [table_rows[i::files] for i in range(files)] if files > 1 else [table_rows]
    for i, chunk in enumerate(chunks):
        p = os.path.join(path, f"part_{i:03d}.{ext}")
        if spec.file_type == "csv":
            write_csv(p, [[r[c] for c in columns] for r in chunk], columns if spec.header else None)
        elif spec.multiline:
            write_json_array(p, chunk)
        else:
            write_json_lines(p, chunk)
