"""Jobs that prepare a text corpus for training language models, one operator a module."""
