"""Generic DataFrame operators that contain no betting logic and compose with ``transform``."""
