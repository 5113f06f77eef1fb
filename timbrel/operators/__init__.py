"""DataFrame-to-DataFrame operators on clips, frames, features and predictions."""
