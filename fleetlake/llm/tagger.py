"""A small character tagger: a bidirectional LSTM under a linear-chain CRF, in numpy.

All arrays have the batch as their last axis, so that each step is a few
operations on long rows.  The gates are piecewise linear.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def _gates(z: np.ndarray, hidden: int) -> np.ndarray:
    """Input, forget and output gates in 0 to 1 and the new content in -1 to 1, in place."""
    gates = z[: 3 * hidden]
    gates *= 0.25
    gates += 0.5
    np.clip(gates, 0, 1, out=gates)
    np.clip(z[3 * hidden :], -1, 1, out=z[3 * hidden :])
    return z


class Tagger:
    """Weights of the network; ``symbols`` and ``tags`` are the sizes of its alphabet and tag set."""

    def __init__(self, symbols: int, tags: int, hidden: int = HIDDEN, seed: int = 3):
        draw = np.random.default_rng(seed)
        new = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": new(tags, 2 * hidden), "bias": new(tags, 1) * 0, "move": new(tags, tags) * 0.1}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = new(4 * hidden, symbols)
            self.weights[f"{side}_in"][hidden : 2 * hidden] += 2  # remember at first
            self.weights[f"{side}_state"] = new(4 * hidden, hidden)

    def _run(self, text: np.ndarray, side: str, kept: list | None = None) -> np.ndarray:
        """The states after each symbol of ``text`` (steps, batch), read from one side."""
        hidden, table, state = self.hidden, self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        steps, batch = text.shape
        h, c = np.zeros((hidden, batch), np.float32), np.zeros((hidden, batch), np.float32)
        out = np.empty((steps, hidden, batch), np.float32)
        for t in range(steps) if side == "left" else range(steps - 1, -1, -1):
            z = np.take(table, text[t], axis=1, mode="clip")
            z += state @ h
            _gates(z, hidden)
            before = c
            c = z[hidden : 2 * hidden] * c
            c += z[:hidden] * z[3 * hidden :]
            if kept is not None:
                kept.append((t, z, before, c, h))
            h = np.clip(c, -1, 1, out=out[t])
            h *= z[2 * hidden : 3 * hidden]
        return out

    def emissions(self, text: np.ndarray) -> np.ndarray:
        """A score for each tag at each place: (steps, tags, batch)."""
        out, hidden = self.weights["out"], self.hidden
        scores = out[:, :hidden] @ self._run(text, "left")
        scores += out[:, hidden:] @ self._run(text, "right")
        scores += self.weights["bias"]
        return scores

    def decode(self, text: np.ndarray) -> np.ndarray:
        """The best tag sequence of each column of ``text``."""
        scores, move = self.emissions(text), self.weights["move"]
        steps, tags, batch = scores.shape
        came = np.zeros((steps, tags, batch), np.uint8)
        total = scores[0]
        for t in range(1, steps):
            best = total[0] + move[0][:, None]
            for tag in range(1, tags):
                other = total[tag] + move[tag][:, None]
                came[t][other > best] = tag
                np.maximum(best, other, out=best)
            best += scores[t]
            total = best
        path = np.empty((steps, batch), np.uint8)
        path[-1] = total.argmax(axis=0)
        columns = np.arange(batch)
        for t in range(steps - 1, 0, -1):
            path[t - 1] = came[t][path[t], columns]
        return path

    def gradients(self, text: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss of the gold tags per place, and its slope in each weight."""
        kept: dict[str, list] = {"left": [], "right": []}
        states = {side: self._run(text, side, kept[side]) for side in kept}
        out, move, hidden = self.weights["out"], self.weights["move"], self.hidden
        both = np.concatenate([states["left"], states["right"]], axis=1)
        scores = out @ both + self.weights["bias"]
        steps, tags, batch = scores.shape
        one = np.eye(tags, dtype=np.float32)[:, gold].transpose(1, 0, 2)

        # Forward and backward sums over all tag sequences, kept in scale at each step.
        peaks = scores.max(axis=1, keepdims=True)
        likely, moves = np.exp(scores - peaks), np.exp(move)
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        scale = np.empty((steps, 1, batch), np.float32)
        for t in range(steps):
            ahead[t] = likely[t] * (moves.T @ ahead[t - 1] if t else 1)
            scale[t] = ahead[t].sum(axis=0)
            ahead[t] /= scale[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = moves @ (likely[t + 1] * behind[t + 1]) / scale[t + 1]
        share = 1.0 / (steps * batch)
        of_path = (scores * one).sum() + (move * np.einsum("tib,tjb->ij", one[:-1], one[1:])).sum()
        loss = float(np.log(scale).sum() + peaks.sum() - of_path) * share
        slope = (ahead * behind - one) * share
        after = likely[1:] * behind[1:] / scale[1:]
        pairs = np.einsum("tib,tjb->ij", ahead[:-1], after) * moves - np.einsum("tib,tjb->ij", one[:-1], one[1:])
        grads = {
            "out": np.einsum("tkb,thb->kh", slope, both), "move": pairs * share,
            "bias": slope.sum(axis=(0, 2))[:, None],
        }
        from_out = np.einsum("kh,tkb->thb", out, slope)
        for k, side in enumerate(kept):
            grads |= self._back(text, side, kept[side], from_out[:, k * hidden : (k + 1) * hidden])
        return loss, grads

    def _back(self, text: np.ndarray, side: str, kept: list, from_out: np.ndarray) -> dict[str, np.ndarray]:
        """Carry the slopes of one side's states back through its steps."""
        hidden, state = self.hidden, self.weights[f"{side}_state"]
        d_state, d_table = np.zeros_like(state), np.zeros_like(self.weights[f"{side}_in"])
        dh, dc = np.zeros_like(from_out[0]), np.zeros_like(from_out[0])
        for t, z, before, c, h in reversed(kept):
            i, f, o, g = (z[k * hidden : (k + 1) * hidden] for k in range(4))
            dh = dh + from_out[t]
            dc = dc + dh * o * (np.abs(c) < 1)
            dz = np.concatenate([dc * g, dc * before, dh * np.clip(c, -1, 1), dc * i])
            inside = (z > 0) & (z < 1)
            inside[3 * hidden :] = np.abs(g) < 1
            dz *= inside
            dz[: 3 * hidden] *= 0.25
            d_state += dz @ h.T
            for row, total in zip(dz, d_table):
                total += np.bincount(text[t], row, len(total))
            dh, dc = state.T @ dz, dc * f
        return {f"{side}_state": d_state, f"{side}_in": d_table}

    def fit(self, text: np.ndarray, gold: np.ndarray, turns: int, batch: int = 128, rate: float = 0.02) -> list[float]:
        """Train on columns of ``text`` and their tags with Adam; returns the loss of each turn."""
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        losses = []
        for turn in range(1, turns + 1):
            columns = np.arange(batch * (turn - 1), batch * turn) % text.shape[1]
            loss, grads = self.gradients(text[:, columns], gold[:, columns])
            step = rate * (1 - 0.9 * turn / turns)
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                move = first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-8)
                self.weights[k] -= (step * move).astype(np.float32)
            losses.append(loss)
        return losses
