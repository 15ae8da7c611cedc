"""The jobs. Each takes a session and the ``location`` of a warehouse, and returns a DataFrame.

Jobs that write also take ``output``: ``location`` itself to change those tables, another folder to
keep the changes in a branch, or nothing for a trial run on scratch storage.
"""
