"""Sorted runs of byte strings with the longest common prefix (LCP) length of consecutive keys.

The LCP lengths serve two purposes. Runs are front-coded for transfer, omitting the shared prefixes.
They are also merged by a loser tree that resolves most comparisons from the lengths alone, and
otherwise compares only the bytes after the common prefix (Bingmann, Sanders and Schimek,
"Communication-efficient string sorting", 2020).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

# (LCP length with the previous key, key, payload)
Entry = tuple[int, bytes, bytes]

# Runs are compressed in frames of this many entries. A merge holds one decompressed frame per run.
ENTRIES_PER_FRAME = 512

_END_OF_RUN = (-1, b"", b"")
_INITIAL_COMPARE_BYTES = 16


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming that the first `known` bytes match."""
    limit = min(len(one), len(other))
    end = known + _INITIAL_COMPARE_BYTES
    if end > limit or one[known:end] == other[known:end]:
        end = limit
    left, right = one[known:end], other[known:end]
    if left == right:
        return limit
    diff_bits = int.from_bytes(left, "big") ^ int.from_bytes(right, "big")
    return end - (diff_bits.bit_length() + 7) // 8


def build_sorted_run(pairs: Iterable[tuple[bytes, bytes]]) -> Iterator[Entry]:
    """Sort (key, payload) pairs and yield them with their LCP lengths."""
    previous_key = b""
    for key, payload in sorted(pairs):
        yield common_prefix(previous_key, key), key, payload
        previous_key = key


def encode(run: Sequence[Entry]) -> list[bytes]:
    """Encode any contiguous slice of a run as compressed, front-coded frames."""
    frames = []
    for start in range(0, len(run), ENTRIES_PER_FRAME):
        lcps, keys, payloads = zip(*run[start : start + ENTRIES_PER_FRAME])
        lcps = lcps if start else (0, *lcps[1:])
        tails = [key[lcp:] for lcp, key in zip(lcps, keys)]
        header = np.array(
            [len(keys), *lcps, *map(len, tails), *map(len, payloads)], "<u4"
        )
        frames.append(
            zstandard.compress(b"".join([header.tobytes(), *tails, *payloads]), 1)
        )
    return frames


def decode(frames: Iterable[bytes]) -> Iterator[Entry]:
    """Decode frames produced by `encode` back into a run."""
    key = b""
    for frame in frames:
        raw = zstandard.decompress(frame)
        count = int.from_bytes(raw[:4], "little")
        sizes = np.frombuffer(raw, "<u4", 3 * count, 4)
        offsets = np.cumsum([4 + sizes.nbytes, *sizes[count:].tolist()]).tolist()
        for index, lcp in enumerate(sizes[:count].tolist()):
            key = key[:lcp] + raw[offsets[index] : offsets[index + 1]]
            yield lcp, key, raw[offsets[count + index] : offsets[count + index + 1]]


def merge(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Perform a k-way merge of sorted runs using an LCP-aware loser tree.

    Each internal node stores the losing run and the LCP of its key with the winning key. Every
    loser on the previous winner's path lost to that winner, and the winner's successor also stores
    its LCP relative to it. Of two keys that are both >= the winner, the one with the longer LCP
    sorts first. Bytes are therefore compared only when the LCPs are equal, starting from the end
    of the common prefix.
    """
    num_runs = len(runs)
    heads = [next(run, _END_OF_RUN) for run in runs]
    losers, lcps = [-1] * num_runs, [0] * num_runs

    def replay(winner: int) -> tuple[int, int]:
        lcp, key, _ = heads[winner]
        node = (num_runs + winner) >> 1
        while node:
            opponent, opponent_lcp = losers[node], lcps[node]
            if opponent < 0:
                losers[node], lcps[node] = winner, lcp
                break
            if opponent_lcp > lcp:
                losers[node], lcps[node] = winner, lcp
                winner = opponent
                lcp = opponent_lcp
                key = heads[opponent][1]
            elif opponent_lcp == lcp >= 0:
                opponent_key = heads[opponent][1]
                lcps[node] = pair_lcp = common_prefix(key, opponent_key, lcp)
                if opponent_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    losers[node], winner, key = winner, opponent, opponent_key
            node >>= 1
        return winner, lcp

    # Build the tree: each run moves up to the first empty node, and the last one reaches the root.
    min_run, lcp = 0, -1
    for run in range(num_runs):
        min_run, lcp = replay(run)
    while lcp >= 0:
        _, key, payload = heads[min_run]
        yield lcp, key, payload
        heads[min_run] = next(runs[min_run], _END_OF_RUN)
        min_run, lcp = replay(min_run)
