"""Readers: the input tables with declared schemas, chain CSV folders and the
text files left by earlier runs."""
