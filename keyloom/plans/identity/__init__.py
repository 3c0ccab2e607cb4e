"""Identity resolution jobs that find the keys belonging to the same owner.

Two keys are linked if they share a value under the same label, unless the value is a name, is blank,
or is a placeholder shared by too many keys. An identity is a connected component of linked keys.
"""
