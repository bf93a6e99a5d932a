"""The batch jobs and reports, by subject.

Every one takes a session and a ``source`` folder of raw tables and returns a DataFrame. A job also
takes an ``output`` folder, under which it keeps its files and its state; without one it makes a
trial run in a new folder. A report writes nothing. Where plain SQL can state a result, a ``.sql``
file of the same name does so, and the tests compare the two.
"""
