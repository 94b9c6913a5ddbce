"""Exponential moving average (EMA) computed from mergeable per-block summaries.

With weight ``a``, a reading ``x`` that comes ``g`` frames after the previous one updates the EMA
from ``y`` to ``(d*y + a*x) / (d + a)``, where ``d = (1 - a)**g`` is the decay. The update is affine
in ``y``, so five values fully describe the effect of any contiguous segment of frames:

- ``opening``: the segment's first non-null reading, or null if there is none,
- ``lead``: the decay over the frames up to and including that reading,
- ``close.level``: the final EMA, assuming the log starts with this segment,
- ``close.slope``: the derivative of that level with respect to the EMA at the first reading,
- ``close.trail``: the decay over the frames after the last reading, or all frames if there is none.
"""

from idlewatch.functions.arrays import fold, running_folds
from idlewatch.operators.blocks import BlockAggregator


def _ema_state_sql(level: str, slope: str = "1D", trailing_decay: str = "1D") -> str:
    return f"struct({level} AS level, {slope} AS slope, {trailing_decay} AS trail)"


def _stretch(first_reading: str, leading_decay: str, final_state: str) -> str:
    return f"struct({first_reading} AS opening, {leading_decay} AS lead, {final_state} AS close)"


_EMPTY_EMA_STATE = _ema_state_sql("double(null)")


class MovingAverage:
    """SQL expression builder for one sensor's EMA over the packed ``rows`` of blocks."""

    def __init__(self, sensor: str, span: float):
        weight = 2 / (span + 1)
        self.sensor = sensor
        self.weight = f"{weight!r}D"
        self.frame_decay = f"{1 - weight!r}D"

    def summary(self) -> BlockAggregator:
        """Build the aggregator that propagates EMA state to subsequent blocks."""
        readings = f"rows.{self.sensor}"
        first_reading = f"get(array_compact({readings}), 0)"
        leading_decay = (
            f"pow({self.frame_decay}, array_position({readings}, {first_reading}))"
        )
        return BlockAggregator(
            of_block=_stretch(
                first_reading,
                leading_decay,
                fold(readings, _EMPTY_EMA_STATE, self._step),
            ),
            empty=_stretch("double(null)", "1D", _EMPTY_EMA_STATE),
            combine=self._join,
        )

    def values(self, prefix_state: str) -> str:
        """Return SQL for the EMA at each frame of a block, starting from ``prefix_state``."""

        def update_state(state: str, frame: str) -> str:
            return self._step(state, f"{frame}.{self.sensor}")

        return f"{running_folds('rows', f'{prefix_state}.close', update_state)}.level"

    def _kept(self, decay: str) -> str:
        """Return SQL for the normalized weight of the previous EMA in an update."""
        return f"({decay} / ({decay} + {self.weight}))"

    def _step(self, state: str, reading: str) -> str:
        decay = f"{state}.trail * {self.frame_decay}"
        prev_weight = self._kept(decay)
        updated_level = f"{reading} + {prev_weight} * ({state}.level - {reading})"
        return f"""CASE
            WHEN {reading} IS NULL THEN {_ema_state_sql(f"{state}.level", f"{state}.slope", decay)}
            WHEN {state}.level IS NULL THEN {_ema_state_sql(reading)}
            ELSE {_ema_state_sql(updated_level, f"{prev_weight} * {state}.slope")}
        END"""

    def _join(self, left: str, right: str) -> str:
        decay = f"{left}.close.trail * {right}.lead"
        prev_weight = f"{right}.close.slope * {self._kept(decay)}"
        trailing_decay = f"{left}.close.trail * {right}.close.trail"
        decayed_state = _ema_state_sql(
            f"{left}.close.level", f"{left}.close.slope", trailing_decay
        )
        merged_state = _ema_state_sql(
            f"{right}.close.level + {prev_weight} * ({left}.close.level - {right}.opening)",
            f"{prev_weight} * {left}.close.slope",
            f"{right}.close.trail",
        )
        return f"""CASE
            WHEN {right}.opening IS NULL THEN {_stretch(f"{left}.opening", f"{left}.lead", decayed_state)}
            WHEN {left}.opening IS NULL THEN {_stretch(f"{right}.opening", decay, f"{right}.close")}
            ELSE {_stretch(f"{left}.opening", f"{left}.lead", merged_state)}
        END"""
