"""Column-level helpers: white space, word tokens, templates and ROUGE parts."""
