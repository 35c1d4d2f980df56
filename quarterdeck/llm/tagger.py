"""A character tagger in numpy: two LSTMs, one from each end, below a CRF over tags.

Texts are tagged in windows that overlap. Neighbouring windows are joined at a character on which
both agree, so spans may cross their borders and none is cut by the change of windows.
"""

from __future__ import annotations

import numpy as np

UNITS = 8
WINDOW, OVERLAP = 384, 32
BATCH_WINDOWS = 1024
#: Symbols: 0 pads; printable ASCII; 97 other letters; 98 anything else.
SYMBOLS = 99


def _symbol_table() -> np.ndarray:
    table = np.full(0x251, 98, np.uint8)
    for code in range(0x250):
        if 32 <= code < 127:
            table[code] = code - 31
        elif chr(code).isalpha():
            table[code] = 97
    table[0x250] = 97
    return table


SYMBOL = _symbol_table()


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return SYMBOL[np.minimum(codes, 0x250)]


class Tagger:
    """Weights: per direction ``inputs`` (gates by symbol) and ``recurrent``; ``emit`` and
    ``offset`` score tags from both states; ``moves[a, b]`` scores tag b after tag a."""

    def __init__(self, tags: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tags = tags
        self.p = {"emit": rng.normal(0, 0.3, (2, tags, UNITS)), "offset": np.zeros((tags, 1)), "moves": np.zeros((tags, tags))}
        for side in "fb":
            self.p[f"inputs_{side}"] = rng.normal(0, 0.3, (4 * UNITS, SYMBOLS))
            self.p[f"inputs_{side}"][UNITS : 2 * UNITS] += 0.5
            self.p[f"recurrent_{side}"] = rng.normal(0, 0.3, (4 * UNITS, UNITS))

    def states(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, unit, window) for symbols ``x`` (time, window), read forwards.
        Gates are input, forget, output and candidate; ``keep`` collects what training needs."""
        inputs, recurrent = self.p[f"inputs_{side}"], self.p[f"recurrent_{side}"]
        steps, windows = x.shape
        n = UNITS
        out = np.empty((steps, n, windows), inputs.dtype)
        hidden = cell = np.zeros((n, windows), inputs.dtype)
        gates = np.empty((4 * n, windows), inputs.dtype)
        for t in range(steps):
            np.take(inputs, x[t], axis=1, out=gates, mode="clip")
            gates += recurrent @ hidden
            np.tanh(gates, out=gates)
            doors = gates[: 3 * n] * 0.5
            doors += 0.5
            before, cell = cell, doors[n : 2 * n] * cell
            cell += doors[:n] * gates[3 * n :]
            squashed = np.tanh(cell)
            if keep is not None:
                keep.append((gates.copy(), doors, before, squashed, hidden))
            hidden = np.multiply(doors[2 * n :], squashed, out=out[t])
        return out

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (time, tag, window)."""
        forwards = self.states(x, "f")
        backwards = self.states(x[::-1], "b")[::-1]
        return self.p["emit"][0] @ forwards + self.p["emit"][1] @ backwards + self.p["offset"]

    def _state_slopes(self, x: np.ndarray, side: str, kept: list, above: np.ndarray, slopes: dict) -> None:
        n, recurrent = UNITS, self.p[f"recurrent_{side}"]
        down = np.zeros_like(above[0])
        d_cell = np.zeros_like(above[0])
        d_gates = np.empty((len(x), 4 * n, x.shape[1]))
        slopes[f"recurrent_{side}"] = np.zeros_like(recurrent)
        for t in range(len(x) - 1, -1, -1):
            gates, doors, before, squashed, hidden = kept[t]
            d_hidden = above[t] + down
            d_cell = d_cell + d_hidden * doors[2 * n :] * (1 - squashed**2)
            d = np.concatenate([d_cell * gates[3 * n :], d_cell * before, d_hidden * squashed, d_cell * doors[:n]])
            d[: 3 * n] *= 0.5
            d *= 1 - gates**2
            d_gates[t] = d
            d_cell = d_cell * doors[n : 2 * n]
            down = recurrent.T @ d
            slopes[f"recurrent_{side}"] += d @ hidden.T
        flat = x.ravel()
        slopes[f"inputs_{side}"] = np.stack(
            [np.bincount(flat, d_gates[:, g].ravel(), SYMBOLS) for g in range(4 * n)]
        )

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of tags ``y`` (time, window) and its gradient."""
        keep_f, keep_b = [], []
        forwards, backwards = self.states(x, "f", keep_f), self.states(x[::-1], "b", keep_b)[::-1]
        score = self.p["emit"][0] @ forwards + self.p["emit"][1] @ backwards + self.p["offset"]
        steps, windows = x.shape
        moves = self.p["moves"]
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + moves[:, :, None], axis=0) + score[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(moves[:, :, None] + (score[t + 1] + behind[t + 1])[None], axis=1)
        total = np.logaddexp.reduce(ahead[-1], axis=0)
        d_score = np.exp(ahead + behind - total)
        pairs = np.exp(
            ahead[:-1, :, None] + moves[None, :, :, None] + (score[1:] + behind[1:])[:, None] - total
        ).sum(axis=(0, 3))
        true = np.eye(self.tags)[y].transpose(0, 2, 1)
        told = np.zeros_like(moves)
        np.add.at(told, (y[:-1].ravel(), y[1:].ravel()), 1)
        loss = (total.sum() - (score * true).sum() - (moves * told).sum()) / windows
        d_score = (d_score - true) / windows
        out = {"moves": (pairs - told) / windows, "offset": d_score.sum(axis=(0, 2))[:, None]}
        out["emit"] = np.stack([np.einsum("tkn,tun->ku", d_score, h) for h in (forwards, backwards)])
        self._state_slopes(x, "f", keep_f, self.p["emit"][0].T @ d_score, out)
        self._state_slopes(x[::-1], "b", keep_b, self.p["emit"][1].T @ d_score[::-1], out)
        return loss, out

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 96, seed: int = 1) -> "Tagger":
        """Fit to windows of symbols and tags (window, time) with Adam, then switch to float32."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for i in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            _, slopes = self.slopes(x[rows].T, y[rows].T)
            size = np.sqrt(sum((g**2).sum() for g in slopes.values()))
            rate = 0.02 * min(1, 2 * (1 - i / (steps + 1)))
            for k, g in slopes.items():
                g = g * min(1, 5 / size)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.p[k] = self.p[k] - rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tags (time, window). A window is all 0 for certain, and skipped, where no other tag
        anywhere gains on tag 0 what the best move could add; the rest are decoded by the CRF."""
        score = self.scores(x)
        moves = self.p["moves"]
        gain = max(0.0, float((moves - moves[0, 0]).max()))
        lead = score[:, 1].copy()
        for tag in range(2, self.tags):
            np.maximum(lead, score[:, tag], out=lead)
        lead -= score[:, 0]
        tags = np.zeros(x.shape, np.uint8)
        todo = np.flatnonzero(lead.max(axis=0) + 2 * gain >= 0)
        if not len(todo):
            return tags
        score = score[:, :, todo]
        best, back = score[0], np.empty(score.shape, np.uint8)
        for t in range(1, len(x)):
            path = best[:, None] + moves[:, :, None]
            back[t] = path.argmax(axis=0)
            best = path.max(axis=0) + score[t]
        tag, every = best.argmax(axis=0), np.arange(len(todo))
        for t in range(len(x) - 1, -1, -1):
            tags[t, todo] = tag
            if t:
                tag = back[t, tag, every]
        return tags

    def tag(self, texts: list[str]) -> np.ndarray:
        """Tags of all characters of all texts, one after the other; windows never span texts."""
        coded = [symbols(t) for t in texts]
        sizes = np.array([len(c) for c in coded], np.int64)
        begins = np.cumsum(sizes) - sizes
        line = np.concatenate([*coded, np.zeros(WINDOW, np.uint8)])
        stride = WINDOW - OVERLAP
        many = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // stride)), 0)
        inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        starts, ends = np.repeat(begins, many) + inside * stride, np.repeat(begins + sizes, many)
        last = inside == np.repeat(many, many) - 1
        order = np.argsort(np.minimum(ends - starts, WINDOW), kind="stable")
        decoded = np.zeros((len(order), WINDOW), np.uint8)
        for i in range(0, len(order), BATCH_WINDOWS):
            rows = order[i : i + BATCH_WINDOWS]
            width = int(min(WINDOW, (ends - starts)[rows].max()))
            spots = starts[rows] + np.arange(width)[:, None]
            decoded[rows, :width] = self.decode(np.where(spots < ends[rows], line[spots], 0)).T
        # Two windows join where their tags agree, as near to the middle of the overlap as possible.
        later = np.flatnonzero(inside > 0)
        agree = decoded[later - 1, stride:] == decoded[later, :OVERLAP]
        joint = np.argmin(np.abs(np.arange(OVERLAP) - OVERLAP // 2) + OVERLAP * ~agree, axis=1)
        low, high = np.zeros(len(order), np.int64), np.minimum(ends - starts, WINDOW)
        low[later], high[later - 1] = joint, stride + joint
        place = np.arange(WINDOW)
        own = (place >= low[:, None]) & (place < high[:, None])
        out = np.zeros(len(line), np.uint8)
        out[(starts[:, None] + place)[own]] = decoded[own]
        return out[: len(line) - WINDOW]
