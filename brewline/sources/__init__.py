"""Readers and writers of the layers, alternative layouts, the paged API source and the topic sink."""
