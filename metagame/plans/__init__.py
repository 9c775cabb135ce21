"""Named jobs: each reads a dataset folder and returns (or writes) one answer."""
