"""SQL expressions for onset detection on a block of an onset strength envelope."""

from timbrel.functions.expressions import bind_variable
from timbrel.settings import AudioSettings


def _local_mean(radius: int) -> str:
    """Build SQL for the moving average of ``x`` within ``radius`` of frame ``t = at[i]``, skipping missing frames."""
    offsets = range(-radius, radius + 1)
    in_window = {
        offset: f"abs(get(at, i + {offset}) - t) <= {radius}" for offset in offsets
    }
    total = " + ".join(
        f"IF({condition}, x[i + {offset}], 0D)"
        for offset, condition in in_window.items()
    )
    count = " + ".join(f"IF({condition}, 1, 0)" for condition in in_window.values())
    has_no_gaps = f"get(at, i + {radius}) - get(at, i - {radius}) = {2 * radius}"
    contiguous_total = " + ".join(f"x[i + {offset}]" for offset in offsets)
    return f"IF({has_no_gaps}, ({contiguous_total}) / {len(offsets)}, ({total}) / ({count}))"


def pick_onsets(
    frame_indices: str, values: str, lowest: str, highest: str, settings: AudioSettings
) -> str:
    """Build SQL that returns the frame indices of the onsets in a block.

    ``frame_indices`` are ascending, relative to the block start, and may have gaps. ``values`` holds the
    envelope at those frames. Both include the context frames around the block. ``lowest`` and ``highest``
    are the envelope's minimum and maximum over the whole recording, used for min-max normalisation.

    A frame is a candidate if its value is no lower than the previous frame's and exceeds the local mean by
    at least the onset margin. A candidate is an onset unless the previous frame is already an onset.
    """
    candidates = f"""
        filter(at, (t, i) ->
            IF(get(at, i - 1) = t - 1, x[i] >= x[i - 1], true)
            AND x[i] >= {_local_mean(settings.onset_radius)} + {settings.onset_margin}D)"""
    onsets = f"""
        aggregate(
            {candidates},
            CAST(array() AS array<int>),
            (found, t) -> IF(try_element_at(found, -1) = t - 1, found, concat(found, array(t))),
            found -> filter(found, t -> t >= 0 AND t < {settings.block_frames}))"""
    scaled = (
        f"transform({values}, value -> (value - {lowest}) / ({highest} - {lowest}))"
    )
    return f"IF({highest} > {lowest}, {bind_variable('at', frame_indices, bind_variable('x', scaled, onsets))}, array())"


def frame_time(frame_no: str, settings: AudioSettings) -> str:
    """Build SQL for the time in seconds from the start of a recording to the centre of a frame."""
    return f"double({frame_no}) * {settings.hop_length} / {settings.sample_rate}"
