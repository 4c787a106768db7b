-- include: refresh_all
