"""URL filters: site rules and glob rules, all matched at once by a bit-parallel automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Addresses that hold no prose of their own on any site: forms, listings, and files of other kinds.
PAGE_GLOBS = {
    "**/login**": "block", "**/signup**": "block", "**/cart/**": "block", "**/checkout/**": "block", "**/search/**": "block",
    "**/tag/**": "block", "**.css": "block", "**.js": "block", "**.jpg": "block", "**.png": "block", "**.gif": "block",
    "**.zip": "block", "**.mp4": "block",
}


class Automaton:
    """Shift-And over many globs: ``*`` stands for any characters but ``/``, ``**`` for any at all.

    A pattern is a row of states, one bit each, and patterns lie side by side in 64-bit words. A byte moves
    every state to the next one where the pattern allows it, and keeps states before a wildcard in place.
    """

    def __init__(self, globs: Sequence[str]):
        steps, loops, self.finals, starts = [], [], [], []
        for glob in globs:
            starts.append(len(steps))
            steps.append(())
            loops.append(())
            for token in re.findall(rb"\*\*|.", glob.encode(), re.DOTALL):
                if token == b"**":
                    loops[-1] = range(256)
                elif token == b"*":
                    loops[-1] = loops[-1] or [b for b in range(256) if b != ord("/")]
                else:
                    steps.append(token)
                    loops.append(())
            self.finals.append(len(steps) - 1)
        size = -(-len(steps) // 64) * 64 or 64
        self.steps, self.loops = self._table(steps, size), self._table(loops, size)
        first = np.zeros((1, size), np.uint8)
        first[0, starts] = 1
        self.start = np.packbits(first, axis=1, bitorder="little").view(np.uint64)

    @staticmethod
    def _table(allowed: Sequence, size: int) -> np.ndarray:
        """For each byte, the states that it may enter (or stay in)."""
        table = np.zeros((256, size), np.uint8)
        for state, found in enumerate(allowed):
            table[list(found), state] = 1
        return np.packbits(table, axis=1, bitorder="little").view(np.uint64)

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Which texts (rows) match which globs (columns), each as a whole."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins, data = (np.cumsum(lengths) - lengths)[order], np.frombuffer(b"".join(texts), np.uint8)
        states = np.repeat(self.start, len(texts), axis=0)
        left = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")  # texts longer than each position
        for position, active in enumerate(left):
            byte, now = data[begins[:active] + position], states[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:active] = (moved & self.steps[byte]) | (now & self.loops[byte])
        bits = np.unpackbits(states.view(np.uint8), axis=1, bitorder="little")[:, self.finals]
        found = np.empty(bits.shape, bool)
        found[order] = bits
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both are empty if it is null or holds no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.regexp_extract(F.coalesce(url, F.lit("")), pattern, n)
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, site_rules: Mapping[str, str], globs: Mapping[str, str] = PAGE_GLOBS, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, glob, verdict`` for every row of ``pages`` (``page_id, url``).

    ``site_rules`` maps ``host/path`` to a verdict: it fits the host and its subdomains where the URL's path starts
    with the rule's. ``globs`` maps patterns over ``.host/path`` to verdicts. Of several fitting ones the longest
    counts (of equally long ones the first by text), and any site rule goes before any glob. ``rule`` and ``glob`` are null where none fits; ``default`` holds where
    neither does, as for null and malformed URLs. Repeated rows get equal results.

    The automaton's tables take 4 KB for every 64 characters of rules, and each task builds them once.
    """
    by_length = lambda rules: sorted(rules, key=lambda r: (-len(r), r))
    sites, patterns = by_length(site_rules), by_length(globs)
    host, path = host_and_path(F.col("url"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([f"*.{site}**" for site in sites] + patterns)
        for batch in batches:
            texts = [f".{h}{p}".encode() for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            fits, columns = automaton.match(texts), []
            for names, part in ((sites, fits[:, : len(sites)]), (patterns, fits[:, len(sites) :])):
                columns.append(pa.array([names[at] if hit else None for at, hit in zip(part.argmax(1), part.any(1))] if names else [None] * len(texts), pa.string()))
            verdicts = [site_rules[r] if r is not None else globs[g] if g is not None else default for r, g in zip(*(c.to_pylist() for c in columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns, pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "glob", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", host.alias("host"), path.alias("path")) \
        .mapInArrow(run, f"page_id {kind}, host string, path string, rule string, glob string, verdict string")
