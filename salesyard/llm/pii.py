"""Personal data in texts: fixed patterns, and a tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and international phone
numbers.  A linear-chain conditional random field finds other forms, such as phone numbers
without a country code, from word shapes and neighbouring words.  It is trained on a small
labelled table.  Only words with a digit or ``@`` can be personal data, so the chains it
decodes are the runs of such words, all runs of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .columns import annotate
from .pii_examples import LABELLED

KINDS = ["email", "ip", "card", "phone"]
TAGS = ["other"] + [f"{part} {kind}" for kind in KINDS for part in ("first", "next")]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A word with a digit or @, from its start.
MARKED_WORD = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
WORD_BEFORE = re.compile(r"(\S{1,20})\s*$")

Span = tuple[int, int]


def email_spans(text: str) -> Iterator[Span]:
    """Every ``local@domain.tld``, leftmost first; each ``@`` is looked at once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Spans (in code points, end exclusive) of each kind that the fixed patterns find."""
    def kept(pattern: re.Pattern, valid) -> list[Span]:
        return [m.span() for m in pattern.finditer(text) if valid(m.group())]

    return {
        "email": list(email_spans(text)),
        "ip": kept(IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in s.split("."))),
        "card": kept(CARD, lambda s: len(s) < 40 and 13 <= len(d := _digits(s)) <= 19 and _luhn(d)),
        "phone": kept(PHONE, lambda s: 9 <= len(_digits(s)) <= 15),
    }


def word_shape(word: str) -> str:
    """Digits as 9, letters as a or A with runs of letters shortened to one."""
    shape = "".join("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:40])
    return re.sub(r"([aA])\1+", r"\1", shape)


def marked_runs(text: str) -> list[list[Span]]:
    """Runs of neighbouring words that have a digit or ``@``."""
    runs: list[list[Span]] = []
    for match in MARKED_WORD.finditer(text):
        if runs and text[runs[-1][-1][1]:match.start()].isspace():
            runs[-1].append(match.span())
        else:
            runs.append([match.span()])
    return runs


def run_features(text: str, run: list[Span]) -> list[list[str]]:
    """Word-shape features of each word of a run, with its neighbours' shapes and the word before the run."""
    before = WORD_BEFORE.search(text, max(0, run[0][0] - 24), run[0][0])
    cue = before.group(1).lower().strip(".:,") if before else ""
    shapes = [word_shape(text[s:e].strip(".,;:!?\"'|")) for s, e in run]
    rows = []
    for i, shape in enumerate(shapes):
        digits = shape.count("9")
        rows.append([
            "shape=" + shape, "short=" + re.sub(r"(.)\1+", r"\1", shape), f"digits={min(digits, 12)}",
            "left=" + (shapes[i - 1] if i else "-"), "right=" + (shapes[i + 1] if i + 1 < len(shapes) else "-"),
            f"cue={cue}", f"cue={cue} {i == 0}", "at" if "@" in shape[1:] else "no at",
            f"colons={min(shape.count(':'), 3)}", "always"])
    return rows


@dataclass(frozen=True)
class ChainField:
    """A linear-chain conditional random field over ``TAGS``."""

    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(cls, labelled: list[str], steps: int = 300, rate: float = 0.3, penalty: float = 0.02) -> ChainField:
        """Maximise the penalised likelihood of marked-up texts (see ``pii_examples``)."""
        runs, tags = [], []
        for line in labelled:
            text, spans = read_markup(line)
            for run in marked_runs(text):
                runs.append(run_features(text, run))
                tags.append([_tag_of(word, spans) for word in run])
        index = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
        count, longest = len(runs), max(map(len, runs))
        x = np.zeros((count, longest, len(index)))
        truth = np.zeros((count, longest, len(TAGS)))
        present = np.zeros((count, longest), bool)
        for r, (run, labels) in enumerate(zip(runs, tags)):
            for w, (names, tag) in enumerate(zip(run, labels)):
                x[r, w, [index[f] for f in names]] = 1
                truth[r, w, tag] = 1
                present[r, w] = True
        weights, moves = np.zeros((len(index), len(TAGS))), _allowed_moves()
        seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
        true_moves = np.einsum("rwa,rwb->ab", truth[:, :-1], truth[:, 1:])
        for _ in range(steps):
            single, pairs = _marginals(x @ weights, moves, present)
            grad_w = np.einsum("rwf,rwt->ft", x, truth - single) - penalty * weights
            grad_m = np.where(moves > -1e8, true_moves - pairs - penalty * moves, 0)
            seen_w += grad_w ** 2
            seen_m += grad_m ** 2
            weights = weights + rate * grad_w / np.sqrt(seen_w)
            moves = moves + rate * grad_m / np.sqrt(seen_m)
        return cls(index, weights, moves)

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The most probable tags of each run, by Viterbi over batches of runs of similar length."""
        result: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        order = sorted(range(len(runs)), key=lambda r: len(runs[r]))
        while order:
            longest = max(4, 2 * len(runs[order[0]]))
            size = next((i for i, r in enumerate(order) if len(runs[r]) > longest), len(order))
            batch, order = order[:min(size, 4096)], order[min(size, 4096):]
            for r, tags in zip(batch, self._decode_batch([runs[r] for r in batch])):
                result[r] = tags
        return result

    def _decode_batch(self, runs: list[list[list[str]]]) -> Iterator[np.ndarray]:
        scores = np.zeros((len(runs), max(map(len, runs)), len(TAGS)))
        for r, run in enumerate(runs):
            for w, names in enumerate(run):
                scores[r, w] = self.weights[[self.index[f] for f in names if f in self.index]].sum(axis=0)
        best = scores[:, 0] + _first_tags()
        back = np.zeros(scores.shape, int)
        history = [best]
        for w in range(1, scores.shape[1]):
            through = best[:, :, None] + self.moves
            back[:, w] = through.argmax(axis=1)
            best = through.max(axis=1) + scores[:, w]
            history.append(best)
        for r, run in enumerate(runs):
            tags = np.zeros(len(run), int)
            tags[-1] = history[len(run) - 1][r].argmax()
            for w in range(len(run) - 1, 0, -1):
                tags[w - 1] = back[r, w, tags[w]]
            yield tags


def _first_tags() -> np.ndarray:
    """A run can't start with the continuation of a span."""
    return np.array([-1e9 if tag.startswith("next") else 0.0 for tag in TAGS])


def _allowed_moves() -> np.ndarray:
    """A continuation follows only its own kind."""
    return np.array([[-1e9 if b.startswith("next") and not a.endswith(b[4:]) else 0.0 for b in TAGS] for a in TAGS])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _marginals(scores: np.ndarray, moves: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each word, and expected count of each move, over padded runs."""
    count, longest, _ = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + _first_tags()
    for w in range(1, longest):
        ahead[:, w] = _log_sum(ahead[:, w - 1, :, None] + moves, 1) + scores[:, w]
    for w in range(longest - 2, -1, -1):
        onward = _log_sum(moves[None] + (scores[:, w + 1] + behind[:, w + 1])[:, None], 2)
        behind[:, w] = np.where(present[:, w + 1, None], onward, 0)
    last = present.sum(axis=1) - 1
    norm = _log_sum(ahead[np.arange(count), last], 1)
    single = np.exp(ahead + behind - norm[:, None, None]) * present[:, :, None]
    joint = (ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - norm[:, None, None, None])
    pairs = np.exp(np.minimum(joint, 0)) * present[:, 1:, None, None]
    return single, pairs.sum(axis=(0, 1))


def read_markup(line: str) -> tuple[str, list[tuple[int, int, str]]]:
    """The plain text of a marked-up line, and its spans with their kinds."""
    text, spans = "", []
    for part in re.split(r"(\[(?:email|ip|card|phone):[^\]]*\])", line):
        marked = re.fullmatch(r"\[(email|ip|card|phone):([^\]]*)\]", part)
        if marked:
            spans.append((len(text), len(text) + len(marked[2]), marked[1]))
            part = marked[2]
        text += part
    return text, spans


def _tag_of(word: Span, spans: list[tuple[int, int, str]]) -> int:
    for start, end, kind in spans:
        if word[0] < end and start < word[1]:
            return TAGS.index(("first " if word[0] <= start else "next ") + kind)
    return 0


def tagged_spans(text: str, run: list[Span], tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of the spans that a run's tags describe, without outer punctuation."""
    starts = [i for i, t in enumerate(tags) if TAGS[t].startswith("first")]
    for i in starts:
        last = i
        while last + 1 < len(tags) and TAGS[tags[last + 1]].startswith("next"):
            last += 1
        start, end = run[i][0], run[last][1]
        while start < end and text[start] in ".,;:!?\"'<>|":
            start += 1
        while end > start and text[end - 1] in ".,;:!?\"'<>|":
            end -= 1
        if end > start:
            yield TAGS[tags[i]][6:], start, end


def find_personal_data(docs: DataFrame, text: str = "text", labelled: list[str] | None = None) -> DataFrame:
    """Add the spans of personal data in each whole text, in code points with exclusive ends.

    * ``pattern_spans`` array<struct<kind,start,end>>: what the fixed patterns find;
    * ``tagged_spans``, of the same type: what the tagger finds beyond them; a span that
      touches one of a pattern's isn't repeated.

    Both are ordered by kind (email, ip, card, phone), then start.  Null and empty texts
    have none.  ``labelled`` are marked-up texts to train the tagger on.
    """
    field = ChainField.fit(labelled or [line for line in LABELLED.splitlines() if line])

    def compute(column: pa.Array):
        texts = pc.fill_null(column, "").to_pylist()
        fixed = [[(kind, s, e) for kind, spans in pattern_spans(t).items() for s, e in spans] for t in texts]
        runs = [(i, run) for i, t in enumerate(texts) for run in marked_runs(t)]
        tags = field.decode([run_features(texts[i], run) for i, run in runs])
        added: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for (i, run), found in zip(runs, tags):
            if found.any():
                added[i] += [span for span in tagged_spans(texts[i], run, found)
                             if not any(span[1] < e and s < span[2] for _, s, e in fixed[i])]
        for spans in added:
            spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        names = ("kind", "start", "end")
        return [[[dict(zip(names, s)) for s in spans] for spans in rows] for rows in (fixed, added)]

    span = "array<struct<kind:string,start:int,end:int>>"
    return annotate(docs, text, compute, f"pattern_spans {span}, tagged_spans {span}")
