SELECT DATE '2018-01-01' + range::INTEGER AS day FROM range(31)
