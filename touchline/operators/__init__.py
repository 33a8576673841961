"""Reports as DataFrame -> DataFrame functions; compose them with ``DataFrame.transform``."""
