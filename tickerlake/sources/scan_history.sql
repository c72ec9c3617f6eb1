SELECT Date, bars FROM wide_download
