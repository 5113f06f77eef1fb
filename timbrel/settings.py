"""Audio analysis parameters and defaults shared by all jobs."""

from dataclasses import dataclass

SEED = 42
NUM_FOLDS = 5
TARGET_GENRE = "disco"
NUM_MAIN_GENRES = 10


@dataclass(frozen=True)
class AudioSettings:
    """Parameters for waveform framing and feature extraction.

    ``block_frames`` only controls the number of frames per row; it never affects results.
    """

    sample_rate: int = 22050
    frame_length: int = 2048
    hop_length: int = 512
    mel_bands: int = 128
    dynamic_range_db: float = 80.0
    tempo_window: int = 344
    variation_window: int = 384
    usual_bpm: float = 120.0
    fastest_bpm: float = 320.0
    onset_radius: int = 4
    onset_margin: float = 0.07
    block_frames: int = 2048

    @property
    def frames_per_minute(self) -> float:
        return 60 * self.sample_rate / self.hop_length

    @property
    def tempo_context(self) -> int:
        """Number of frames that the tempogram windows cover on each side of a frame."""
        return max(self.tempo_window, self.variation_window) // 2

    @property
    def onset_context(self) -> int:
        """Number of lookback frames needed to determine whether a frame is an onset.

        Every other frame in a run of consecutive candidates is an onset, so the start of the run matters.
        Within a run, the normalized envelope is non-decreasing and stays ``onset_margin`` above its local mean,
        so it increases by more than twice that margin every ``onset_radius`` frames. It cannot exceed 1,
        which bounds the run length.
        """
        max_steps = int(1 / (2 * self.onset_margin)) + 1
        return self.onset_radius * (max_steps + 2)


DEFAULT_AUDIO = AudioSettings()
