from lexlake.cli import main

main()
