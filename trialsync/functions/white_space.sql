-- The characters with the Unicode White_Space property, for use in trim().
array_to_string([chr(code::INTEGER) FOR code IN
    [9, 10, 11, 12, 13, 32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]
], '')
