"""Plain single-machine versions of the corpus jobs, written for clarity and compared with them."""

import base64
import hashlib
import re
from collections import Counter

import xxhash


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(docs, distance=3):
    """doc -> smallest document reachable, from {doc: fingerprint}."""
    root = {d: d for d in docs}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    prints = {}
    for d in sorted(docs):
        first = prints.setdefault(docs[d], d)
        root[find(d)] = find(first)
    distinct = sorted(prints)
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((find(prints[a]), find(prints[b])))
                root[y] = x
    return {d: find(d) for d in docs}


def url_verdict(url, rules, default="allow"):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = lower(host)
    best = None
    for rule, verdict in rules:
        rule_host, _, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            if best is None or len(rule) > len(best[0]):
                best = (rule, verdict)
    return (host, path, *(best or (None, default)))


def personal_data(text):
    """(kind, start, end) by the patterns, kinds in order."""
    text = text or ""

    def luhn(digits):
        total = 0
        for i, c in enumerate(reversed(digits)):
            n = int(c) * (1 + i % 2)
            total += n - 9 if n > 9 else n
        return total % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, valid in rules for m in re.finditer(pattern, text) if valid(m.group())]


def benchmark_hits(text, items, window=13):
    """(words, words inside occurrences, ids of the items that occur)."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        passage = words_of(item_text)
        size = min(window, len(passage))
        patterns = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else ()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in patterns:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def page_records(pages):
    """page -> (payload bytes, digest, type, refers to), from [(page, html)]."""
    first = {}
    for page, html in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    return {page: (len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                   "response" if first[html or ""] == page else "revisit",
                   None if first[html or ""] == page else first[html or ""]) for page, html in pages}


def aligned_tokens(docs, folder):
    """doc -> (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), from {doc: text}."""
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(b): b for b in plain}
    symbols |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def spell(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("\u2581", " ").encode()

    groups, links = {}, {}
    for doc, text in docs.items():
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, spell(i)) for i in second.encode(text or "")]
        spelled = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != spelled or b"".join(t for _, t in b) != spelled:
            a = b = []
        owners = [[n for n, (_, token) in enumerate(tokens) for _ in token] for tokens in (a, b)]
        links[doc] = [(a[m][0], b[n][0]) for m, n in sorted(set(zip(*owners)))]
        groups[doc], m, n, at_a, at_b = [], 0, 0, 0, 0
        while m < len(a):
            group = ([], [])
            while not group[0] or at_a != at_b:
                if at_a <= at_b:
                    group[0].append(a[m][0])
                    at_a, m = at_a + len(a[m][1]), m + 1
                else:
                    group[1].append(b[n][0])
                    at_b, n = at_b + len(b[n][1]), n + 1
            groups[doc].append(group)
    counts = Counter(pair for found in links.values() for pair in set(found))
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(count, best.get(a, 0))
    written = {d: ";".join("|".join(",".join(map(str, side)) for side in g) for g in found) for d, found in groups.items()}
    return {d: (sum(len(g[0]) for g in groups[d]), sum(len(g[1]) for g in groups[d]), len(groups[d]), len(links[d]),
                sum(counts[p] == best[p[0]] for p in links[d]), sum(counts[p] for p in links[d]),
                hashlib.sha256(written[d].encode()).hexdigest() if written[d] else "") for d in docs}
