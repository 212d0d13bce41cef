"""papyra: Spark jobs for a preprint archive, a company directory and a file-search platform.

Every operator is a DataFrame -> DataFrame function; jobs that read whole tables take the
folder of the tables as an argument.  See README.md for the map of modules.
"""

__version__ = "0.1.0"
