"""Label-file ingestion on the raw-lines table against a plain Python parser."""

from collections import defaultdict

from etabflow import jobs, tables

CODES = ["code_qp", "qp", "cod_var", "codeqpv", "code_qpv"]
LABELS = ["lib_qp", "libqpv", "lib_qpv", "lib_var"]


def parse(line):
    """Comma-separated fields; '"' quoting with doubled quotes; an unquoted
    empty field is None, a quoted one ''."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"' and i + 1 < n and line[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    buf.append(line[i])
                    i += 1
            value = "".join(buf)
            while i < n and line[i] != ",":
                i += 1
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            value = line[i:j] or None
            i = j
        fields.append(value)
        if i >= n:
            return fields
        i += 1


def pick(names, cands):
    for c in cands:
        hits = [k for k, n in enumerate(names) if n is not None and n.lower() == c]
        if hits:
            return hits[-1]
    return None


def test_ingest_matches_brute_force(spark, small_dir):
    rows = tables.read(spark, small_dir, tables.ZONE_LABEL_FILES).collect()
    files = defaultdict(dict)
    for r in rows:
        files[r["file_name"]][r["line_no"]] = r["line"]
    want = {}
    resolution = {}
    for name, lines in files.items():
        header = parse(lines[1].lstrip("\ufeff"))
        ci, li = pick(header, CODES), pick(header, LABELS)
        resolution[name] = (header[ci] if ci is not None else None,
                            header[li] if li is not None else None)
        if ci is None or li is None:
            continue
        best = {}
        for no, line in lines.items():
            if no == 1:
                continue
            f = parse(line)
            code = f[ci] if ci < len(f) else None
            label = f[li] if li < len(f) else None
            if code is None:
                continue
            cur = best.get(code)
            if code not in best or (label is not None and (cur is None or label < cur)):
                best[code] = label
        for code, label in best.items():
            want[(name, code)] = label
    got = {(r[0], r[1]): r[2] for r in jobs.zone_label_csv_ingest(spark, small_dir).collect()}
    assert got == want
    res = {r[0]: (r[1], r[2]) for r in jobs.label_header_resolution(spark, small_dir).collect()}
    assert res == resolution
